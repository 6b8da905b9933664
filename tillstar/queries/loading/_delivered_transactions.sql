SELECT line_id, file_name, fields[1]::BIGINT AS transaction_id, fields[2]::DATE AS transaction_date,
    fields[3]::BIGINT AS store_id, fields[4]::BIGINT AS customer_id, fields[5]::BIGINT AS product_id,
    fields[6]::INT AS quantity, fields[7]::DECIMAL(18, 2) AS unit_price, fields[8]::DECIMAL(18, 2) AS discount_pct,
    fields[9]::DECIMAL(18, 2) AS discount_amount, fields[10]::DECIMAL(18, 2) AS total_amount,
    fields[11]::DECIMAL(18, 2) AS total_cost, fields[12]::DECIMAL(18, 2) AS profit, fields[13] AS payment_method,
    fields[14]::INT AS year, fields[15]::INT AS month, fields[16]::INT AS quarter, fields[17] AS day_of_week,
    fields[18]::DECIMAL(18, 2) AS profit_margin
FROM ({{loading/_checked_lines}})
WHERE file_kind = 'transactions' AND reason IS NULL
