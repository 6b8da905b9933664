SELECT 'month' AS panel, * EXCLUDE (month) FROM ({{dashboards/monthly_trend}})
UNION ALL SELECT 'quarter', * EXCLUDE (year, quarter) FROM ({{dashboards/quarterly_trend}})
UNION ALL SELECT 'weekday', * FROM ({{dashboards/weekday_revenue}})
UNION ALL SELECT 'season', * FROM ({{dashboards/season_revenue}})
