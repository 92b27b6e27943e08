SELECT run_id, layer, dataset, check_name, check_type, fail_count, total_count,
    round((100 * fail_pct)::DECIMAL(30, 12), 4)::DOUBLE AS fail_pct, details
FROM dq_check_results
WHERE status = 'FAIL'
