SELECT (row_number() OVER (ORDER BY sum(amount), payment_method))::INT AS position, payment_method AS label,
    count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS revenue, avg(profit_margin_pct) AS avg_margin
FROM labelled
WHERE payment_method IS NOT NULL
GROUP BY payment_method
ORDER BY position
