SELECT dimension, missing_id, count(*) AS transactions, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (
    SELECT 'product' AS dimension, product_id AS missing_id, * FROM sales ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'store', store_id, * FROM sales ANTI JOIN raw_stores USING (store_id)
    UNION ALL SELECT 'customer', customer_id, * FROM sales ANTI JOIN raw_customers USING (customer_id)
)
GROUP BY ALL
