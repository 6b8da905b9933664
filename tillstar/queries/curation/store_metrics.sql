FROM raw_stores LEFT JOIN (
    SELECT store_id, sum(amount)::DECIMAL(28, 2) AS total_revenue, sum(gain)::DECIMAL(28, 2) AS total_profit,
        count(*) AS num_transactions, count(DISTINCT customer_id) AS unique_customers,
        avg(amount) AS revenue_per_transaction, total_revenue / nullif(unique_customers, 0) AS revenue_per_customer
    FROM labelled
    GROUP BY store_id
) USING (store_id)
