SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM unnest(['quantity', 'total_amount', 'profit', 'profit_margin_pct']) measures(measure)
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS('^(quantity|total_amount|profit|profit_margin_pct)$')::DOUBLE FROM cleaned)
    ON COLUMNS(*) INTO NAME measure VALUE x
) USING (measure)
GROUP BY ALL
