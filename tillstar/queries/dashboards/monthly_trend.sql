SELECT (row_number() OVER (ORDER BY month))::INT AS position, strftime(month, '%Y-%m') AS label, *
FROM (SELECT date_trunc('month', transaction_date)::DATE AS month, {{dashboards/_measures}} FROM labelled GROUP BY 1)
WHERE month IS NOT NULL
ORDER BY position
