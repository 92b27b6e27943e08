SELECT run_id, count(*) AS checks_run, count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'WARN') AS warnings, count(*) FILTER (status = 'FAIL') AS failed,
    count(*) FILTER (status = 'INFO') AS measurements,
    round((100 * passed / nullif(checks_run - measurements, 0))::DECIMAL(18, 10), 1)::DOUBLE AS pass_rate_pct,
    if(failed > 0, 'STOP', if(warnings > 0, 'REVIEW', 'HEALTHY')) AS overall
FROM dq_check_results
GROUP BY run_id
