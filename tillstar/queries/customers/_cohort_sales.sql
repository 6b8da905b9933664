SELECT *, date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id))::DATE AS cohort,
    date_trunc('month', transaction_date)::DATE AS order_month,
    date_diff('month', cohort, order_month)::INT AS period_number
FROM basket_lines
