SELECT check_type, count(*) FILTER (status = 'FAIL') AS failed, count(*) FILTER (status = 'WARN') AS warnings,
    count(*) AS total_checks
FROM dq_latest_results
WHERE status <> 'INFO'
GROUP BY ALL
