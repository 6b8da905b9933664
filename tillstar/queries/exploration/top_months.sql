SELECT (row_number() OVER (ORDER BY avg(total_amount) DESC, month_name))::INT AS position, month_name,
    avg(total_amount) AS avg_transaction
FROM cleaned
WHERE month_name IS NOT NULL AND total_amount IS NOT NULL
GROUP BY month_name
ORDER BY position
LIMIT 3
