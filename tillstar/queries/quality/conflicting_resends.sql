WITH cells AS (
    FROM (SELECT transaction_id, COLUMNS(* EXCLUDE (transaction_id, received_at))::VARCHAR FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (transaction_id))))
),
changes AS (
    SELECT transaction_id, list(name ORDER BY name) AS changed_columns
    FROM (SELECT transaction_id, name FROM (SELECT DISTINCT * FROM cells) GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
),
variants AS (
    SELECT transaction_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM raw_transactions)
    GROUP BY ALL
)
SELECT transaction_id, count(*) AS rows_received, versions,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at, changed_columns,
    first(total_amount ORDER BY received_at) AS kept_amount, last(total_amount ORDER BY received_at) AS latest_amount
FROM raw_transactions JOIN variants USING (transaction_id) JOIN changes USING (transaction_id)
GROUP BY ALL
