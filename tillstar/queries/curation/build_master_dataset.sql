SELECT transaction_id, transaction_date, store_id, customer_id, product_id, total_amount, profit, product_name,
    category, margin_category, store_name, region, city, customer_segment, lifetime_value
FROM ({{curation/master_dataset}})
