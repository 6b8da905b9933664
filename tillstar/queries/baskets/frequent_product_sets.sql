WITH pairs AS (
    SELECT basket, [one.product_id, other.product_id] AS product_ids
    FROM basket_items one JOIN basket_items other USING (basket)
    WHERE one.product_id < other.product_id
),
triples AS (
    SELECT basket, list_append(product_ids, product_id)
    FROM pairs JOIN basket_items USING (basket)
    WHERE product_ids[2] < product_id
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets, count(*) / n AS support
FROM (FROM pairs UNION ALL FROM triples), (SELECT max(basket) AS n FROM basket_items)
GROUP BY product_ids, n
HAVING count(*) >= 3 AND 2000 * count(*) >= n
