SELECT store_id, transaction_date,
    count(*) FILTER (NOT late) AS transactions,
    coalesce(sum(total_amount) FILTER (NOT late), 0)::DECIMAL(28, 2) AS revenue,
    count(*) FILTER (late) AS late_transactions,
    coalesce(sum(total_amount) FILTER (late), 0)::DECIMAL(28, 2) AS late_revenue
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE > transaction_date + 2 AS late FROM sales)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
