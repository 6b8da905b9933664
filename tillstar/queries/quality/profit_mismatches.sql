SELECT transaction_id, store_id, total_amount, total_cost, profit, calculated_profit,
    (profit - calculated_profit)::DECIMAL(18, 2) AS difference
FROM cleaned
WHERE abs(difference) > 0.01
