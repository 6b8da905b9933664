SELECT store_id, year, (row_number() OVER (store_year ORDER BY sum(amount) DESC, product_id))::INT AS position,
    product_id, product_name, sum(amount)::DECIMAL(28, 2) AS revenue, sum(units)::BIGINT AS units_sold,
    100 * sum(amount) / nullif(sum(sum(amount)) OVER store_year, 0) AS revenue_share_pct
FROM labelled SEMI JOIN raw_products USING (product_id)
WHERE store_id IS NOT NULL AND year IS NOT NULL
GROUP BY store_id, year, product_id, product_name
WINDOW store_year AS (PARTITION BY store_id, year)
QUALIFY position <= 5
