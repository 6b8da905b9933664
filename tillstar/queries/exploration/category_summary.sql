SELECT category, {{dashboards/_measures}} FROM labelled WHERE category IS NOT NULL GROUP BY ALL
ORDER BY revenue DESC, category
