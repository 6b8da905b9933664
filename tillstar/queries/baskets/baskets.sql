SELECT customer_id, transaction_date, list(product_id ORDER BY transaction_id) AS product_ids,
    count(*)::INT AS basket_size
FROM basket_lines
GROUP BY ALL
