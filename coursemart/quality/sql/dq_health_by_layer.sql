SELECT layer, count(*) AS checks_run, count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'WARN') AS warnings, count(*) FILTER (status = 'FAIL') AS failed,
    round((100 * passed / nullif(count(*) FILTER (status <> 'INFO'), 0))::DECIMAL(18, 10), 1)::DOUBLE AS pass_rate_pct,
    if(failed > 0, 'STOP', if(warnings > 0, 'REVIEW', 'HEALTHY')) AS overall_health, max(executed_at) AS last_checked
FROM dq_latest_results
GROUP BY layer
