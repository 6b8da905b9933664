SELECT customer_id, customer_name, region, category, count(*) AS transactions,
    sum(total_amount)::DECIMAL(28, 2) AS revenue, max(transaction_date) AS last_purchase
FROM sales JOIN raw_customers USING (customer_id) JOIN raw_stores USING (store_id) JOIN raw_products USING (product_id)
GROUP BY ALL
