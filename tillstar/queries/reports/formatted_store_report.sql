SELECT store_name, city, region, state,
    '$' || format('{:,.2f}', COLUMNS('^(revenue|profit|avg_transaction)$')::DOUBLE),
    avg_margin::VARCHAR || '%' AS avg_margin
FROM ({{reports/store_ranking}})
