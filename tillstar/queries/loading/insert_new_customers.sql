WITH delivered AS MATERIALIZED (
    SELECT line_id, fields[1]::BIGINT AS customer_id, fields
    FROM ({{loading/_checked_lines}})
    WHERE file_kind = 'customers' AND reason IS NULL
)
SELECT *, false AS is_new FROM raw_customers
UNION ALL
SELECT customer_id, fields[2], fields[3], fields[4]::DATE, fields[5], true
FROM delivered ANTI JOIN raw_customers USING (customer_id)
QUALIFY line_id = min(line_id) OVER (PARTITION BY customer_id)
