FROM (
    SELECT count(*) AS rows_read, count(*) - count(DISTINCT transaction_id) AS duplicates_removed
    FROM raw_transactions
)
POSITIONAL JOIN ({{exploration/revenue_breakdown}})
POSITIONAL JOIN (SELECT count(DISTINCT cohort) AS cohorts_tracked FROM ({{customers/cohort_activity}}))
POSITIONAL JOIN ({{baskets/basket_summary}})
