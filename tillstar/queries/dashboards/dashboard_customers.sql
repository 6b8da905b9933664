SELECT 'segment' AS panel, * FROM ({{dashboards/segment_revenue}})
UNION ALL BY NAME SELECT 'size' AS panel, * FROM ({{dashboards/size_distribution}})
