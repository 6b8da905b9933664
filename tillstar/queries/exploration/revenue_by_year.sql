SELECT year, sum(amount)::DECIMAL(28, 2) AS revenue FROM labelled WHERE year IS NOT NULL GROUP BY ALL ORDER BY year
