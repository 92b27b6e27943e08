SELECT layer, dataset, check_name, check_type, status, fail_count, total_count,
    round((100 * fail_pct)::DECIMAL(30, 12), 4)::DOUBLE AS fail_pct,
    round((100 * threshold_pct)::DECIMAL(30, 12), 4)::DOUBLE AS threshold_pct, owner, details
FROM dq_latest_results
WHERE status IN ('FAIL', 'WARN')
