FROM raw_customers LEFT JOIN (
    SELECT customer_id, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS lifetime_value, count(*) AS transaction_count,
        date_diff('day', min(transaction_date), max(transaction_date))::INT AS customer_tenure_days,
        lifetime_value / transaction_count AS avg_order_value
    FROM sales
    GROUP BY customer_id
) USING (customer_id)
