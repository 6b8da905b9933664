SELECT (row_number() OVER (ORDER BY revenue DESC, region))::INT AS position, region AS label, revenue, profit,
    transactions, transactions / sum(transactions) OVER () * 100 AS share_pct
FROM ({{exploration/region_summary}})
ORDER BY position
