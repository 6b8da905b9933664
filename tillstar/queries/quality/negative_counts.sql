SELECT unnest(['quantity', 'total_amount', 'profit']) AS column_name, count(*) AS rows_checked,
    unnest([count(*) FILTER (quantity < 0), count(*) FILTER (total_amount < 0), count(*) FILTER (profit < 0)])
        AS rows_flagged
FROM sales
