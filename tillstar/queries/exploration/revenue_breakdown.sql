SELECT coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
    coalesce(sum(profit), 0)::DECIMAL(28, 2) AS total_profit,
    avg(total_amount) AS avg_transaction,
    median(total_amount::DOUBLE) AS median_transaction,
    100 * total_profit / nullif(total_revenue, 0) AS overall_margin_pct
FROM sales
