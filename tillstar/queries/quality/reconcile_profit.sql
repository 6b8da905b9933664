SELECT transaction_id, total_amount, total_cost, profit, calculated_profit,
    (profit - calculated_profit)::DECIMAL(18, 2) AS difference,
    coalesce(abs(difference) > 0.01, false) AS is_mismatch
FROM cleaned
