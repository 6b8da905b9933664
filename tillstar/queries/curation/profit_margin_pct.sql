SELECT transaction_id, profit, total_amount, profit_margin_pct FROM cleaned
