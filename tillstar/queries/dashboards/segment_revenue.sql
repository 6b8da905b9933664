SELECT (row_number() OVER (ORDER BY sum(amount) DESC, customer_segment))::INT AS position, customer_segment AS label,
    count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS revenue, count(DISTINCT customer_id) AS buyers,
    buyers / sum(buyers) OVER () * 100 AS buyer_share_pct
FROM labelled
WHERE customer_segment IS NOT NULL
GROUP BY customer_segment
ORDER BY position
