WITH delivered AS MATERIALIZED ({{loading/_delivered_transactions}})
SELECT transaction_id, transaction_date, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
    discount_amount, total_amount, total_cost, profit, profit_margin, payment_method
FROM delivered ANTI JOIN sales USING (transaction_id)
QUALIFY line_id = min(line_id) OVER (PARTITION BY transaction_id)
