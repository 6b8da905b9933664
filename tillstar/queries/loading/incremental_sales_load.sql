WITH arrivals AS (
    SELECT *, date_trunc('quarter', make_timestamp(epoch_us(received_at)))::DATE AS load_start FROM raw_transactions
),
outcomes AS (
    SELECT *, row_number() OVER sendings = 1 AS inserted, load_start > min(load_start) OVER sendings AS stored_before
    FROM arrivals
    WINDOW sendings AS (PARTITION BY transaction_id ORDER BY received_at)
)
SELECT load_start, count(*) AS rows_read,
    count(*) FILTER (stored_before) AS already_stored,
    count(*) FILTER (inserted) AS rows_inserted,
    count(*) FILTER (NOT inserted AND NOT stored_before) AS repeats_in_load,
    count(*) FILTER (inserted AND transaction_date < load_start) AS backdated_rows,
    (sum(count(*) FILTER (inserted)) OVER so_far)::BIGINT AS rows_stored,
    coalesce(sum(sum(total_amount) FILTER (inserted)) OVER so_far, 0)::DECIMAL(28, 2) AS revenue_stored
FROM outcomes
GROUP BY load_start
WINDOW so_far AS (ORDER BY load_start)
