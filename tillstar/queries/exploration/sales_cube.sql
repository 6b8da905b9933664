SELECT grouping(year, region, category, customer_segment)::INT AS rolled_up, year, region, category, customer_segment,
    count(*) AS transactions, count(DISTINCT customer_id) AS buyers,
    sum(amount)::DECIMAL(28, 2) AS revenue, sum(gain)::DECIMAL(28, 2) AS profit
FROM labelled
GROUP BY CUBE (year, region, category, customer_segment)
HAVING count(*) > 0
