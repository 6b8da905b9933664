SELECT panel, label, count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT amount, unnest(['month', 'category_revenue', 'price_vs_profit', 'region', 'segment', 'payment']) AS panel,
        unnest([strftime(transaction_date, '%Y-%m'), category, product_name, region, customer_segment, payment_method])
            AS label
    FROM labelled
)
WHERE label <> ''
GROUP BY ALL
