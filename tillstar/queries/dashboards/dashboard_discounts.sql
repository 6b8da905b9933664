SELECT 'discount' AS panel, * EXCLUDE (overall_avg_margin) FROM ({{dashboards/discount_impact}})
UNION ALL
SELECT 'overall', 1, 'All', count(*), coalesce(sum(amount), 0)::DECIMAL(28, 2), avg(profit_margin_pct) FROM labelled
UNION ALL
SELECT 'payment', * FROM ({{dashboards/payment_revenue}})
