SELECT (row_number() OVER (ORDER BY year, quarter))::INT AS position, year || '-Q' || quarter AS label, *
FROM (SELECT year, quarter, {{dashboards/_measures}} FROM labelled WHERE year IS NOT NULL GROUP BY ALL)
ORDER BY position
