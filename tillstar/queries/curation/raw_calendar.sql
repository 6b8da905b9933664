SELECT transaction_id, transaction_date, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
    quarter(transaction_date)::INT AS quarter, dayname(transaction_date) AS day_of_week
FROM till_lines
