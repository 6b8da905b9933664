WITH delivered AS MATERIALIZED (
    SELECT file_kind, fields[1]::BIGINT AS id, arg_min(fields, line_id) AS f
    FROM ({{loading/_checked_lines}})
    WHERE reason IS NULL
    GROUP BY ALL
),
products AS (
    SELECT product_id, product_name, category, false AS new_product FROM raw_products
    UNION ALL SELECT id, f[2], f[3], true FROM delivered ANTI JOIN raw_products ON id = product_id
    WHERE file_kind = 'products'
),
stores AS (
    SELECT store_id, store_name, region, false AS new_store FROM raw_stores
    UNION ALL SELECT id, f[2], f[3], true FROM delivered ANTI JOIN raw_stores ON id = store_id
    WHERE file_kind = 'stores'
),
customers AS (
    SELECT customer_id, customer_segment, false AS new_customer FROM raw_customers
    UNION ALL SELECT id, f[5], true FROM delivered ANTI JOIN raw_customers ON id = customer_id
    WHERE file_kind = 'customers'
),
merged AS (
    SELECT transaction_id, transaction_date, store_id, customer_id, product_id, total_amount, false AS new_sale
    FROM sales
    UNION ALL SELECT id, f[2]::DATE, f[3]::BIGINT, f[4]::BIGINT, f[5]::BIGINT, f[10]::DECIMAL(18, 2), true
    FROM delivered ANTI JOIN sales ON id = transaction_id
    WHERE file_kind = 'transactions'
),
buyers AS (
    SELECT customers.*, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS lifetime_value,
        sum(total_amount) FILTER (new_sale) AS added_value
    FROM customers JOIN merged USING (customer_id)
    GROUP BY ALL
)
SELECT merged.* EXCLUDE (new_sale), product_name, category, store_name, region, customer_segment, lifetime_value,
    CASE
        WHEN new_sale THEN 'inserted'
        WHEN new_customer OR added_value <> 0
            OR new_product AND coalesce(product_name, category) IS NOT NULL
            OR new_store AND coalesce(store_name, region) IS NOT NULL THEN 'updated'
        ELSE 'unchanged'
    END AS refresh_action
FROM merged LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id) LEFT JOIN buyers USING (customer_id)
