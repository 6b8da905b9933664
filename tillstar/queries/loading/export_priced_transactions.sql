SELECT priced.* EXCLUDE (profit_margin), year, month, quarter, day_of_week, profit_margin
FROM ({{curation/price_lines}}) priced JOIN ({{curation/raw_calendar}}) USING (transaction_id)
