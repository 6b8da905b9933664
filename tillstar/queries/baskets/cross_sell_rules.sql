WITH singles AS (SELECT * FROM shared_baskets WHERE a = b)
SELECT pair.a AS antecedent_id, pair.b AS consequent_id, pair.baskets AS pair_baskets, pair.baskets / n AS support,
    pair.baskets / antecedent.baskets AS confidence, confidence / (consequent.baskets / n) AS lift
FROM shared_baskets pair
JOIN singles antecedent ON antecedent.a = pair.a
JOIN singles consequent ON consequent.a = pair.b,
(SELECT max(basket) AS n FROM basket_items)
WHERE pair.a <> pair.b AND pair.baskets >= 3 AND 10 * pair.baskets >= antecedent.baskets
