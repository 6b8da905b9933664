SELECT position, label, transactions FROM ({{dashboards/discount_impact}})
ORDER BY position
