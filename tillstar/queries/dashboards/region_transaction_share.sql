SELECT (row_number() OVER (ORDER BY label))::INT AS position, label, transactions,
    round_even(share_pct * 10, 0) / 10 AS share_pct
FROM ({{dashboards/region_revenue}})
ORDER BY 1
