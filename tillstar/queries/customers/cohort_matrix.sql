WITH activity AS ({{customers/cohort_activity}}),
cells AS (SELECT DISTINCT cohort, unnest(range(max(period_number) OVER () + 1)) AS period_number FROM activity)
SELECT cohort, list(customers ORDER BY period_number) AS customers_by_period
FROM cells LEFT JOIN activity USING (cohort, period_number)
GROUP BY ALL
