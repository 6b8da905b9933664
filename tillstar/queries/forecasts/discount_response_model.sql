WITH observed AS (
    SELECT category, discount_pct::DOUBLE AS x, quantity AS y
    FROM labelled
    WHERE category IS NOT NULL AND quantity > 0 AND discount_pct BETWEEN 0 AND 100
)
SELECT category, count(*) AS observations,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, pow(corr(y, x), 2), NULL) AS r_squared
FROM observed
GROUP BY ALL
