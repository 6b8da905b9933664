WITH listed AS (
    SELECT till_lines.* REPLACE (coalesce(discount_pct, 0) AS discount_pct), unit_price, unit_cost,
        unit_price::DECIMAL(30, 2) * quantity AS gross
    FROM till_lines LEFT JOIN raw_products USING (product_id)
)
SELECT transaction_id, transaction_date, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
    (gross * discount_pct * 0.01)::DECIMAL(18, 2) AS discount_amount,
    (gross - discount_amount)::DECIMAL(18, 2) AS total_amount,
    (unit_cost * quantity)::DECIMAL(18, 2) AS total_cost,
    (total_amount - total_cost)::DECIMAL(18, 2) AS profit,
    (100 * profit / nullif(total_amount, 0))::DECIMAL(30, 10)::DECIMAL(18, 2) AS profit_margin,
    payment_method
FROM listed
