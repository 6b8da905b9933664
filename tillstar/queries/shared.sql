-- Tables that the statements of all queries may use.
WITH RECURSIVE sales AS (
    SELECT * FROM raw_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1
),
fact_sales AS (
    SELECT transaction_id, transaction_date, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
        discount_amount, total_amount, total_cost, profit, profit_margin, payment_method
    FROM sales
),
cleaned AS (
    SELECT transaction_id, transaction_date, store_id, customer_id, product_id, quantity, unit_price,
        coalesce(discount_pct, 0) AS discount_pct,
        coalesce(discount_amount, 0) AS discount_amount,
        total_amount, total_cost, profit, payment_method,
        year(transaction_date)::INT AS year,
        month(transaction_date)::INT AS month,
        quarter(transaction_date)::INT AS quarter,
        (isodow(transaction_date) - 1)::INT AS day_of_week,
        profit_margin,
        (total_amount - total_cost)::DECIMAL(18, 2) AS calculated_profit,
        monthname(transaction_date) AS month_name,
        dayname(transaction_date) AS day_name,
        weekofyear(transaction_date)::INT AS week_of_year,
        if(isodow(transaction_date) >= 6, 1, 0) AS is_weekend,
        CASE
            WHEN month(transaction_date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(transaction_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(transaction_date) IN (6, 7, 8) THEN 'Summer'
            ELSE 'Fall'
        END AS season,
        round_even(profit::DOUBLE / nullif(total_amount, 0)::DOUBLE * 100 * 100, 0) / 100 AS profit_margin_pct,
        if(discount_pct > 0, 1, 0) AS discount_given,
        round_even(total_amount::DOUBLE / nullif(quantity, 0) * 100, 0) / 100 AS revenue_per_unit,
        CASE
            WHEN total_amount < 50 THEN 'Small'
            WHEN total_amount < 200 THEN 'Medium'
            WHEN total_amount < 500 THEN 'Large'
            ELSE 'Very Large'
        END AS transaction_size
    FROM sales
),
-- Cleaned sales with their labels, and with amount, gain and units that are 0 where missing.
labelled AS (
    SELECT cleaned.*, product_name, category, store_name, region, customer_segment,
        coalesce(total_amount, 0) AS amount, coalesce(profit, 0) AS gain, coalesce(quantity, 0) AS units
    FROM cleaned
    LEFT JOIN raw_products USING (product_id)
    LEFT JOIN raw_stores USING (store_id)
    LEFT JOIN raw_customers USING (customer_id)
),
basket_lines AS (
    SELECT * FROM sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
basket_items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, transaction_date) AS basket, product_id
    FROM basket_lines
    WHERE product_id IS NOT NULL
),
-- Baskets per ordered pair of products; a product paired with itself gives its own baskets.
shared_baskets AS (
    SELECT one.product_id AS a, other.product_id AS b, count(*) AS baskets
    FROM basket_items one JOIN basket_items other USING (basket)
    GROUP BY ALL
)
