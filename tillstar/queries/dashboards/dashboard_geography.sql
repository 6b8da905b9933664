WITH cells AS (
    SELECT region, category, {{dashboards/_measures}}
    FROM labelled
    WHERE region IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT 'region_category' AS panel, (row_number() OVER (ORDER BY region, category))::INT AS position, region AS label,
    category, coalesce(revenue, 0) AS revenue, coalesce(profit, 0) AS profit, coalesce(transactions, 0) AS transactions
FROM (FROM (SELECT DISTINCT region FROM cells), (SELECT DISTINCT category FROM cells))
LEFT JOIN cells USING (region, category)
UNION ALL BY NAME SELECT 'region' AS panel, * FROM ({{dashboards/region_revenue}})
UNION ALL BY NAME SELECT 'top_stores' AS panel, * FROM ({{dashboards/top_stores}})
