WITH sliced AS (
    SELECT *, unnest(['all', 'layer', 'dataset', 'check_type', 'run_id']) AS dimension,
        unnest(['all', layer, dataset, check_type, run_id]) AS value
    FROM dq_latest_results
)
SELECT dimension, value, count(*) AS checks_run, count(*) FILTER (status = 'PASS') AS pass_count,
    count(*) FILTER (status = 'WARN') AS warn_count, count(*) FILTER (status = 'FAIL') AS fail_count_total,
    warn_count + fail_count_total AS issue_count,
    100 * count(*) FILTER (severity <> 'INFO' AND status = 'PASS') / nullif(count(*) FILTER (severity <> 'INFO'), 0)
        AS pass_rate_pct,
    sum(fail_count)::BIGINT AS total_failures, max(executed_at) AS latest_check_time
FROM sliced
GROUP BY dimension, value
