SELECT layer, dataset, count(*) FILTER (status = 'FAIL') AS failed, count(*) FILTER (status = 'WARN') AS warnings,
    count(*) FILTER (status = 'PASS') AS passed
FROM dq_latest_results
WHERE status <> 'INFO'
GROUP BY ALL
