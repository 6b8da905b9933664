SELECT transaction_date, count(*) AS baskets, count(*) FILTER (basket_size > 1) AS multi_item_baskets,
    avg(basket_size) AS avg_basket_size, max(basket_size)::BIGINT AS max_basket_size
FROM ({{baskets/baskets}})
GROUP BY ALL
