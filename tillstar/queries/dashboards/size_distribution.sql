FROM (VALUES (1, 'Small'), (2, 'Medium'), (3, 'Large'), (4, 'Very Large')) sizes(position, label)
LEFT JOIN (SELECT transaction_size AS label, count(*) AS transactions FROM cleaned GROUP BY ALL) USING (label)
ORDER BY position
