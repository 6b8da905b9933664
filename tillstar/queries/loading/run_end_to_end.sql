SELECT unnest(['warehouse', 'reports', 'curated', 'dashboards']) AS stage, unnest([1, 1, 2, 2]) AS finished_in_run,
    count(*) AS transactions,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(profit), 0)::DECIMAL(28, 2) AS profit
FROM sales
