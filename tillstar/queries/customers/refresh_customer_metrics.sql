SELECT customer_id, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS lifetime_value, count(*) AS transaction_count,
    min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
        AS refresh_action
FROM (SELECT *, epoch_us(received_at) >= epoch_us(TIMESTAMP '2024-10-01') AS is_new FROM sales)
WHERE customer_id IS NOT NULL
GROUP BY ALL
