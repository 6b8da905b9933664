SELECT cleaned.*, product_name, category, margin_category, store_name, region, city, customer_segment, lifetime_value
FROM cleaned
LEFT JOIN ({{curation/product_metrics}}) USING (product_id)
LEFT JOIN raw_stores USING (store_id)
LEFT JOIN ({{curation/customer_metrics}}) USING (customer_id)
