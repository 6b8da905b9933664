SELECT customer_id, sum(amount)::DECIMAL(28, 2) AS lifetime_value, count(*) AS transaction_count,
    avg(amount) AS avg_order_value, max(transaction_date) AS last_purchase,
    date_diff('day', min(transaction_date), max(transaction_date))::INT AS customer_tenure_days
FROM labelled
WHERE customer_id IS NOT NULL
GROUP BY ALL
