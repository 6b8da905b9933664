SELECT (SELECT count(*) FROM raw_products) AS products,
    (SELECT count(*) FROM raw_stores) AS stores,
    (SELECT count(*) FROM raw_customers) AS customers,
    count(*) AS transactions,
    sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
    sum(profit)::DECIMAL(28, 2) AS total_profit
FROM sales
