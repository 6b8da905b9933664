FROM (
    VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'),
        (7, 'Sunday')
) days(position, label)
LEFT JOIN (SELECT day_name AS label, {{dashboards/_measures}} FROM labelled GROUP BY ALL) USING (label)
ORDER BY position
