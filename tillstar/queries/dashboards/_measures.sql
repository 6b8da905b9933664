sum(amount)::DECIMAL(28, 2) AS revenue, sum(gain)::DECIMAL(28, 2) AS profit, count(*) AS transactions
