SELECT transaction_id, transaction_date, store_id, customer_id, product_id, profit,
    q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM sales, (SELECT quantile_cont(profit::DOUBLE, 0.25) AS q1, quantile_cont(profit::DOUBLE, 0.75) AS q3 FROM sales)
WHERE profit NOT BETWEEN lower_bound::DECIMAL(30, 6) AND upper_bound::DECIMAL(30, 6)
