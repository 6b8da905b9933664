SELECT * EXCLUDE (payment_method, year, month, quarter, day_of_week, received_at), payment_method FROM raw_transactions
