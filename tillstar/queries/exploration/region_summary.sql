SELECT region, {{dashboards/_measures}} FROM labelled WHERE region IS NOT NULL GROUP BY ALL ORDER BY region
