WITH RECURSIVE singles AS (SELECT * FROM shared_baskets WHERE a = b),
links AS (
    SELECT pair.a, pair.b
    FROM shared_baskets pair JOIN singles one ON one.a = pair.a JOIN singles other ON other.a = pair.b
    WHERE pair.a <> pair.b AND pair.baskets >= 2 AND 20 * pair.baskets >= one.baskets + other.baskets - pair.baskets
),
reachable(product_id, a) AS (
    SELECT a, a FROM singles
    UNION
    SELECT product_id, b FROM reachable JOIN links USING (a)
)
SELECT product_id, min(a) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.a = product_id) AS linked_products
FROM reachable
GROUP BY product_id
