SELECT transaction_id, discount_pct, discount_amount FROM cleaned
