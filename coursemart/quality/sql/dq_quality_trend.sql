SELECT run_id, layer, min(executed_at) AS run_at, count(*) FILTER (status <> 'INFO') AS checks_scored,
    round((100 * count(*) FILTER (status = 'PASS') / nullif(checks_scored, 0))::DECIMAL(18, 10), 1)::DOUBLE
        AS pass_rate_pct,
    count(*) FILTER (status = 'WARN') AS warnings, count(*) FILTER (status = 'FAIL') AS failed
FROM dq_check_results
GROUP BY run_id, layer
