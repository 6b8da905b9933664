-- The measures of the reports. Casting a mean to nine places first removes the noise of its double.
count(transaction_id) AS transactions,
sum(quantity)::BIGINT AS units_sold,
sum(total_amount)::DECIMAL(28, 2) AS revenue,
sum(profit)::DECIMAL(28, 2) AS profit,
avg(total_amount)::DECIMAL(30, 9)::DECIMAL(18, 2) AS avg_transaction,
avg(profit_margin)::DECIMAL(30, 9)::DECIMAL(18, 2) AS avg_margin,
(100 * sum(total_amount) / nullif(sum(sum(total_amount)) OVER (), 0))::DECIMAL(30, 9)::DECIMAL(18, 2) AS revenue_share
