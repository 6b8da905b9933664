SELECT transaction_id, transaction_date, year, month, month_name, quarter, day_of_week, day_name, week_of_year,
    is_weekend
FROM cleaned
