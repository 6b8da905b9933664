SELECT * REPLACE (revenue::DECIMAL(28, 2) AS revenue)
FROM (
    SELECT 0 AS report_no, 'sales_preview' AS report_name, count(*) AS row_count, NULL AS revenue
    FROM ({{reports/sales_preview}})
    UNION ALL SELECT 1, 'table_overview', count(*), NULL FROM ({{reports/table_overview}})
    UNION ALL SELECT 2, 'business_totals', count(*), NULL FROM ({{reports/business_totals}})
    UNION ALL SELECT 3, 'top_products', count(*), sum(revenue) FROM ({{reports/top_products}})
    UNION ALL SELECT 4, 'regional_performance', count(*), sum(revenue) FROM ({{reports/regional_performance}})
    UNION ALL SELECT 5, 'segment_performance', count(*), sum(revenue) FROM ({{reports/segment_performance}})
    UNION ALL SELECT 6, 'monthly_sales', count(*), sum(revenue) FROM ({{reports/monthly_sales}})
    UNION ALL SELECT 7, 'top_customers', count(*), NULL FROM ({{reports/top_customers}})
    UNION ALL SELECT 8, 'payment_mix', count(*), sum(revenue) FROM ({{reports/payment_mix}})
    UNION ALL SELECT 9, 'category_performance', count(*), sum(revenue) FROM ({{reports/category_performance}})
    UNION ALL SELECT 10, 'store_ranking', count(*), sum(revenue) FROM ({{reports/store_ranking}})
    UNION ALL SELECT 11, 'product_profitability', count(*), sum(revenue) FROM ({{reports/product_profitability}})
    UNION ALL SELECT 12, 'weekday_pattern', count(*), sum(revenue) FROM ({{reports/weekday_pattern}})
    UNION ALL SELECT 13, 'lifetime_value_by_segment', count(*), NULL FROM ({{reports/lifetime_value_by_segment}})
    UNION ALL SELECT 14, 'category_turnover', count(*), sum(revenue) FROM ({{reports/category_turnover}})
    UNION ALL SELECT 15, 'yearly_performance', count(*), sum(revenue) FROM ({{reports/yearly_performance}})
    UNION ALL SELECT 16, 'store_age_performance', count(*), sum(revenue) FROM ({{reports/store_age_performance}})
    UNION ALL SELECT 17, 'cross_sell_pairs', count(*), NULL FROM ({{reports/cross_sell_pairs}})
)
