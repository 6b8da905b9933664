SELECT count(*) AS baskets, avg(basket_size) AS avg_basket_size, count(*) FILTER (basket_size > 1) AS multi_item_baskets
FROM ({{baskets/baskets}})
