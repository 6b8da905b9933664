SELECT position, label, count(amount) AS transactions, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
    avg(profit_margin_pct) AS avg_margin, (SELECT avg(profit_margin_pct) FROM cleaned) AS overall_avg_margin
FROM ({{dashboards/_discount_ranges}}) LEFT JOIN labelled ON discount_pct BETWEEN lowest AND highest
GROUP BY position, label
ORDER BY position
