SELECT transaction_id, transaction_date, store_id, customer_id, product_id, total_amount, lower_bound, upper_bound
FROM sales, ({{quality/_amount_fences}})
WHERE total_amount NOT BETWEEN lower_bound::DECIMAL(30, 6) AND upper_bound::DECIMAL(30, 6)
