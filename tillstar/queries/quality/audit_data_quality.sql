SELECT 'missing' AS check_name, *, NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound
FROM ({{quality/critical_nulls}})
UNION ALL
SELECT 'duplicate', 'transaction_id', count(*), count(*) - count(DISTINCT transaction_id), NULL, NULL
FROM raw_transactions
UNION ALL
SELECT 'negative', *, NULL, NULL FROM ({{quality/negative_counts}})
UNION ALL
SELECT 'mismatch', 'profit', count(*), count(*) FILTER (is_mismatch), NULL, NULL FROM ({{quality/reconcile_profit}})
UNION ALL
SELECT 'outlier', 'total_amount', (SELECT count(*) FROM sales), (SELECT count(*) FROM ({{quality/amount_outliers}})), *
FROM ({{quality/_amount_fences}})
