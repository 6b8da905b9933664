SELECT customer_segment, cohort, period_number,
    max(count(DISTINCT customer_id)) OVER (PARTITION BY customer_segment, cohort) AS cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    100 * active_customers / cohort_size AS retention_pct,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
    (sum(revenue) OVER (PARTITION BY customer_segment, cohort ORDER BY period_number))::DECIMAL(28, 2)
        AS cumulative_revenue
FROM ({{customers/_cohort_sales}}) JOIN raw_customers USING (customer_id)
WHERE customer_segment IS NOT NULL
GROUP BY 1, 2, 3
