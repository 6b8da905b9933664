SELECT table_name, rows_read, rows_stored AS rows_inserted, rows_read - rows_stored AS rows_skipped,
    0::BIGINT AS rerun_inserted, rows_stored, 'loaded' AS status, revenue, profit
FROM (
    SELECT *, if(table_name = 'fact_sales', (SELECT count(*) FROM raw_transactions), rows_stored) AS rows_read
    FROM ({{loading/load_relational_database}})
)
