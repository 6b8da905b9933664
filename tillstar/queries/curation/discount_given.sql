SELECT transaction_id, discount_pct, discount_amount, discount_given FROM cleaned
