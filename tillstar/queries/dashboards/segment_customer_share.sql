SELECT position, label, buyers, round_even(buyer_share_pct * 10, 0) / 10 AS buyer_share_pct
FROM ({{dashboards/segment_revenue}})
ORDER BY position
