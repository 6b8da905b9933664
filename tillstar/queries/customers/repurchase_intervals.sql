SELECT customer_id, count(*) AS shopping_days, avg(gap) AS avg_gap_days, median(gap) AS median_gap_days,
    max(gap)::INT AS max_gap_days, arg_max(gap, transaction_date)::INT AS last_gap_days
FROM (
    SELECT *, transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS gap
    FROM (SELECT DISTINCT customer_id, transaction_date FROM basket_lines)
)
GROUP BY ALL
HAVING count(*) > 1
