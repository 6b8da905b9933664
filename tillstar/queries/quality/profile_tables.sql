SELECT 'raw_products' AS table_name, * FROM (WITH profiled AS (FROM raw_products) {{quality/_profile}})
UNION ALL SELECT 'raw_stores', * FROM (WITH profiled AS (FROM raw_stores) {{quality/_profile}})
UNION ALL SELECT 'raw_customers', * FROM (WITH profiled AS (FROM raw_customers) {{quality/_profile}})
UNION ALL
SELECT 'raw_transactions', *
FROM (WITH profiled AS (SELECT * EXCLUDE (received_at) FROM raw_transactions) {{quality/_profile}})
