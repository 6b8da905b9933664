-- Each data line of the delivery with its unquoted fields, and its reason and column_name if it is bad.
WITH layouts(file_kind, names) AS (
    VALUES ('products', ['product_id', 'product_name', 'category', 'unit_cost', 'unit_price']),
        ('stores', ['store_id', 'store_name', 'region', 'city', 'state', 'opened_date']),
        ('customers', ['customer_id', 'customer_name', 'email', 'join_date', 'customer_segment']),
        ('transactions', ['transaction_id', 'transaction_date', 'store_id', 'customer_id', 'product_id', 'quantity',
            'unit_price', 'discount_pct', 'discount_amount', 'total_amount', 'total_cost', 'profit', 'payment_method',
            'year', 'month', 'quarter', 'day_of_week', 'profit_margin'])
),
split AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_formed,
        [nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '')
            FOR piece IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM delivery_lines JOIN layouts USING (file_kind)
    WHERE line_no > 1
),
misfits AS (
    SELECT line_id, arg_min(name, place) AS misfit
    FROM (SELECT line_id, unnest(names) AS name, unnest(fields) AS field, unnest(range(len(names))) AS place FROM split)
    WHERE field IS NOT NULL AND CASE
        WHEN name LIKE '%_id'
            THEN NOT regexp_full_match(field, '-?[0-9]+') OR try_cast(field AS BIGINT) IS NULL
        WHEN name IN ('quantity', 'year', 'month', 'quarter')
            THEN NOT regexp_full_match(field, '-?[0-9]+') OR try_cast(field AS INT) IS NULL
        WHEN regexp_matches(name, '^(unit|discount|total|profit)')
            THEN NOT regexp_full_match(field, '-?[0-9]+(\.[0-9]{1,2})?') OR try_cast(field AS DECIMAL(18, 2)) IS NULL
        WHEN name LIKE '%_date'
            THEN length(field) <> 10 OR try_cast(field AS DATE)::VARCHAR IS DISTINCT FROM field
    END
    GROUP BY ALL
)
SELECT line_id, file_name, file_kind, line_no, line_text,
    CASE
        WHEN NOT well_formed OR len(fields) <> len(names) THEN 'bad_layout'
        WHEN fields[1] IS NULL THEN 'missing_key'
        WHEN misfit LIKE '%_date' THEN 'bad_date'
        WHEN misfit IS NOT NULL THEN 'bad_number'
    END AS reason,
    CASE reason WHEN 'bad_layout' THEN NULL WHEN 'missing_key' THEN names[1] ELSE misfit END AS column_name,
    if(reason IS NULL, fields, NULL) AS fields
FROM split LEFT JOIN misfits USING (line_id)
