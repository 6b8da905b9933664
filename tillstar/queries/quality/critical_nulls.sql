SELECT column_name, rows_checked, rows_checked - filled AS rows_flagged
FROM (
    UNPIVOT (
        SELECT count(*) AS rows_checked, count(COLUMNS('_id$|^transaction_date$|^total_amount$')) FROM raw_transactions
    ) ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME column_name VALUE filled
)
