-- Money is in whole cents until the end, so that scaling rounds exactly.
WITH yearly AS (
    SELECT category, product_id, year(transaction_date)::INT AS year, sum(quantity) AS q,
        (sum(coalesce(discount_amount, 0)) * 100)::HUGEINT AS d,
        (sum(total_amount) * 100)::HUGEINT + d AS g,
        (sum(total_cost) * 100)::HUGEINT AS c
    FROM sales JOIN raw_products USING (product_id)
    WHERE category IS NOT NULL AND transaction_date IS NOT NULL AND quantity IS NOT NULL
        AND total_amount IS NOT NULL AND total_cost IS NOT NULL
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT category, year, base.g - base.d - base.c AS p0, this.g - this.d - this.c AS p1,
        this.g AS g1, this.d AS d1, this.c AS c1,
        if(this.q > 0 AND base.q > 0, 2 * base.q, NULL) AS divisor,
        sign(base.g) * ((2 * abs(base.g) * this.q + base.q) // divisor) AS g0,
        sign(base.d) * ((2 * abs(base.d) * this.q + base.q) // divisor) AS d0,
        sign(base.c) * ((2 * abs(base.c) * this.q + base.q) // divisor) AS c0
    FROM yearly this FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) base USING (category, product_id, year)
),
cents AS (
    SELECT category, year, sum(p0) AS prior_profit, sum(p1) AS profit, sum(g0 - d0 - c0 - p0) AS volume_effect,
        sum(g1 - g0) AS price_effect, sum(d0 - d1) AS discount_effect, sum(c0 - c1) AS cost_effect,
        sum(coalesce(p1, 0) - coalesce(p0, 0)) FILTER (divisor IS NULL) AS range_effect
    FROM compared
    GROUP BY ALL
    HAVING count(p0) > 0 AND count(p1) > 0
)
SELECT category, year,
    (coalesce(prior_profit, 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS prior_profit,
    (coalesce(profit, 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS profit,
    (coalesce(volume_effect, 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS volume_effect,
    (coalesce(price_effect, 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS price_effect,
    (coalesce(discount_effect, 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS discount_effect,
    (coalesce(cost_effect, 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS cost_effect,
    (coalesce(range_effect, 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS range_effect
FROM cents
