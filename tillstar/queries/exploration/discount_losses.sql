SELECT category, discount_pct, count(*) AS transactions, sum(discount_amount)::DECIMAL(28, 2) AS discount_total,
    sum(amount)::DECIMAL(28, 2) AS revenue, sum(gain)::DECIMAL(28, 2) AS profit,
    count(*) FILTER (gain < 0) AS loss_sales,
    count(*) FILTER (gain < 0 AND gain + discount_amount >= 0) AS losses_from_discount
FROM labelled
WHERE category IS NOT NULL
GROUP BY ALL
