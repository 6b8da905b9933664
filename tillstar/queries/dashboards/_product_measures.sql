sum(amount)::DECIMAL(28, 2) AS revenue, sum(gain)::DECIMAL(28, 2) AS profit, sum(units)::BIGINT AS units_sold,
count(*) AS transactions, avg(unit_price) AS avg_price,
round_even(sum(gain)::DOUBLE / nullif(sum(amount), 0)::DOUBLE * 100 * 100, 0) / 100 AS margin_pct,
CASE WHEN margin_pct > 40 THEN 'green' WHEN margin_pct > 30 THEN 'orange' ELSE 'red' END AS band, 35 AS target_pct
