SELECT customer_segment, count(DISTINCT customer_id) AS buyers, sum(amount)::DECIMAL(28, 2) AS revenue,
    round_even(sum(total_amount)::DOUBLE / count(total_amount) * 100, 0) / 100 AS avg_transaction,
    sum(gain)::DECIMAL(28, 2) AS profit
FROM labelled
WHERE customer_segment IS NOT NULL
GROUP BY ALL
