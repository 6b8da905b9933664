SELECT *,
    round_even((unit_price::DOUBLE - unit_cost::DOUBLE) / nullif(unit_price, 0)::DOUBLE * 100 * 100, 0) / 100
        AS margin_pct,
    CASE WHEN margin_pct < 30 THEN 'Low Margin' WHEN margin_pct < 50 THEN 'Medium Margin' ELSE 'High Margin' END
        AS margin_category
FROM raw_products LEFT JOIN (
    SELECT product_id, sum(units)::BIGINT AS total_units_sold, sum(amount)::DECIMAL(28, 2) AS total_revenue,
        sum(gain)::DECIMAL(28, 2) AS total_profit, count(*) AS num_sales, avg(gain) AS avg_profit_per_sale
    FROM labelled
    GROUP BY product_id
) USING (product_id)
