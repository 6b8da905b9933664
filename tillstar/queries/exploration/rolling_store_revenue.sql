SELECT *,
    (sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(28, 2) AS revenue_7d,
    (sum(revenue) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(28, 2) AS revenue_28d,
    (sum(revenue) OVER (PARTITION BY store_id, year(transaction_date) ORDER BY transaction_date))::DECIMAL(28, 2)
        AS revenue_ytd
FROM (SELECT store_id, transaction_date, sum(amount)::DECIMAL(28, 2) AS revenue FROM labelled GROUP BY ALL)
WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW by_day AS (PARTITION BY store_id ORDER BY transaction_date)
