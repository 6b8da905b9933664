SELECT transaction_id, total_amount, transaction_size FROM cleaned
