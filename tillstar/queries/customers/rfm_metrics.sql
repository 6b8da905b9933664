SELECT customer_id, ((SELECT max(transaction_date) FROM sales) + 1 - max(transaction_date))::INT AS recency,
    count(*) AS frequency, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS monetary
FROM sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
