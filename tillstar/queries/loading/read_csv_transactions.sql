SELECT * EXCLUDE (line_id) FROM ({{loading/_delivered_transactions}})
