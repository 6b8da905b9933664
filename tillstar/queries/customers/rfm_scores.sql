WITH buyers AS (
    SELECT *, (monetary * 100)::BIGINT AS cents, row_number() OVER (ORDER BY frequency, customer_id) AS place
    FROM ({{customers/rfm_metrics}})
),
quartiles AS (
    SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS r, quantile_cont(cents, [0.25, 0.5, 0.75]) AS m, count(*) AS n
    FROM buyers
)
SELECT customer_id, recency, frequency, monetary,
    4 - (r[1] < recency)::INT - (r[2] < recency)::INT - (r[3] < recency)::INT AS r_score,
    greatest(1, ceil(4 * (place - 1) / nullif(n - 1, 0)))::INT AS f_score,
    1 + (m[1] < cents)::INT + (m[2] < cents)::INT + (m[3] < cents)::INT AS m_score,
    r_score::VARCHAR || f_score || m_score AS rfm_score
FROM buyers, quartiles
