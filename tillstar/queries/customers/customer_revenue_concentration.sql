SELECT customer_id, monetary AS lifetime_value, row_number() OVER ranking AS position,
    (sum(monetary) OVER ranking)::DECIMAL(28, 2) AS cumulative_value,
    100 * cumulative_value / nullif(sum(monetary) OVER (), 0) AS cumulative_share_pct
FROM ({{customers/rfm_metrics}})
WINDOW ranking AS (ORDER BY monetary DESC, customer_id)
