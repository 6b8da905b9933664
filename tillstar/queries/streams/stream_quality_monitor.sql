SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS rows_received,
    count(*) FILTER (
        transaction_date IS NULL OR product_id IS NULL OR store_id IS NULL OR customer_id IS NULL
        OR total_amount IS NULL
    ) AS missing_critical,
    count(*) FILTER (discount_pct IS NULL OR discount_amount IS NULL) AS missing_discount,
    count(*) FILTER (least(quantity, total_amount, profit) < 0) AS negative_values,
    count(*) FILTER (abs(profit - total_amount + total_cost) > 0.01) AS profit_mismatches
FROM raw_transactions
GROUP BY ALL
