SELECT q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM (
    SELECT quantile_cont(total_amount::DOUBLE, 0.25) AS q1, quantile_cont(total_amount::DOUBLE, 0.75) AS q3
    FROM sales
)
