SELECT transaction_id, discount_pct, discount_amount, label AS discount_range
FROM cleaned LEFT JOIN ({{dashboards/_discount_ranges}}) ON discount_pct BETWEEN lowest AND highest
