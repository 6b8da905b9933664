WITH arrivals AS (
    SELECT 'products' AS file_kind, product_id AS id, NULL::DECIMAL(18, 2) AS amount, NULL AS line_id FROM raw_products
    UNION ALL SELECT 'stores', store_id, NULL, NULL FROM raw_stores
    UNION ALL SELECT 'customers', customer_id, NULL, NULL FROM raw_customers
    UNION ALL SELECT 'transactions', transaction_id, total_amount, NULL FROM sales
    UNION ALL SELECT file_kind, fields[1]::BIGINT, fields[10]::DECIMAL(18, 2), line_id FROM ({{loading/_checked_lines}})
),
outcomes AS (
    SELECT *, id IS NOT NULL AND row_number() OVER (PARTITION BY file_kind, id ORDER BY line_id NULLS FIRST) = 1 AS kept
    FROM arrivals
)
SELECT file_kind, count(line_id) AS lines_read,
    count(line_id) FILTER (id IS NULL) AS rejected,
    count(line_id) FILTER (kept) AS inserted,
    count(line_id) FILTER (id IS NOT NULL AND NOT kept) AS skipped,
    count(*) FILTER (kept) AS rows_stored,
    (sum(amount) FILTER (kept))::DECIMAL(28, 2) AS revenue
FROM unnest(['products', 'stores', 'customers', 'transactions']) kinds(file_kind) LEFT JOIN outcomes USING (file_kind)
GROUP BY ALL
