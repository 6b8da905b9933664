SELECT (row_number() OVER (ORDER BY revenue, label))::INT AS position, * EXCLUDE (position)
FROM (FROM ({{dashboards/price_vs_profit}}) ORDER BY revenue DESC, label LIMIT 10)
ORDER BY 1
