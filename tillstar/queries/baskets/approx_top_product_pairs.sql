SELECT one.product_id AS product_id_1, other.product_id AS product_id_2, count(*) AS estimated_count
FROM sales one JOIN sales other USING (customer_id, transaction_date)
WHERE one.product_id < other.product_id
GROUP BY 1, 2
QUALIFY 2000 * count(*) >= sum(count(*)) OVER ()
