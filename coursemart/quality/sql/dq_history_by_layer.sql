SELECT layer, count(DISTINCT run_id) AS runs, count(*) AS checks_run, count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'WARN') AS warnings, count(*) FILTER (status = 'FAIL') AS failed,
    max(executed_at) AS last_run
FROM dq_check_results
GROUP BY layer
