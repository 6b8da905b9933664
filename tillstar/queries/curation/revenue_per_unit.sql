SELECT transaction_id, total_amount, quantity, revenue_per_unit FROM cleaned
