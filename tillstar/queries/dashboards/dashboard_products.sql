SELECT 'category_revenue' AS panel, * FROM ({{dashboards/category_revenue}})
UNION ALL SELECT 'category_margin', * FROM ({{dashboards/category_margin}})
UNION ALL SELECT 'top_products', * FROM ({{dashboards/top_product_revenue}})
UNION ALL SELECT 'price_vs_profit', * FROM ({{dashboards/price_vs_profit}})
