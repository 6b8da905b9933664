SELECT (row_number() OVER (ORDER BY count(*) DESC, rfm_score))::INT AS position, rfm_score, count(*) AS customers
FROM ({{customers/rfm_scores}})
WHERE rfm_score IS NOT NULL
GROUP BY rfm_score
ORDER BY position
LIMIT 10
