SELECT * EXCLUDE (fields) FROM ({{loading/_checked_lines}}) WHERE reason IS NOT NULL
