WITH accounts AS (
    SELECT customer_id, join_date, count(transaction_id) AS purchases, coalesce(sum(total_amount), 0) AS spent,
        nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM raw_customers LEFT JOIN sales USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, first_value(customer_id) OVER (person ORDER BY join_date NULLS LAST, customer_id) AS surviving_id,
    count(*) OVER person AS accounts,
    (sum(purchases) OVER person)::BIGINT AS transaction_count,
    (sum(spent) OVER person)::DECIMAL(28, 2) AS lifetime_value
FROM accounts
WINDOW person AS (PARTITION BY address, if(address IS NULL, customer_id, NULL))
