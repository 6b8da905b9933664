FROM (VALUES (1, 'Spring'), (2, 'Summer'), (3, 'Fall'), (4, 'Winter')) seasons(position, label)
LEFT JOIN (SELECT season AS label, {{dashboards/_measures}} FROM labelled GROUP BY ALL) USING (label)
ORDER BY position
