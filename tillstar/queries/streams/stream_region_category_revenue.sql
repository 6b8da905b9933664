SELECT date_trunc('month', transaction_date)::DATE AS month, region, category, count(*) AS transactions,
    sum(amount)::DECIMAL(28, 2) AS revenue, sum(gain)::DECIMAL(28, 2) AS profit
FROM labelled
WHERE transaction_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2, 3
