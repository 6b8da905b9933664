SELECT cohort, order_month, period_number, count(DISTINCT customer_id) AS customers
FROM ({{customers/_cohort_sales}})
GROUP BY ALL
