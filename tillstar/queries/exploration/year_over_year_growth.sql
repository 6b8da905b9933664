WITH months AS (
    SELECT category, date_trunc('month', transaction_date)::DATE AS month, sum(amount)::DECIMAL(28, 2) AS revenue
    FROM labelled
    WHERE category IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT months.*, earlier.revenue AS prior_revenue,
    if(earlier.revenue > 0, 100 * (months.revenue - earlier.revenue) / earlier.revenue, NULL) AS growth_pct
FROM months
LEFT JOIN months earlier ON earlier.category = months.category AND earlier.month = months.month - INTERVAL 1 YEAR
