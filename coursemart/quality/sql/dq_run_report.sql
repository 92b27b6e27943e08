SELECT run_id, layer, dataset, check_name, check_type, status, fail_count, total_count,
    round((100 * fail_pct)::DECIMAL(30, 12), 4)::DOUBLE AS fail_pct, metric_value, details,
    checks_run, pass_rate_pct, overall
FROM dq_check_results JOIN (SELECT * FROM dq_run_summary ORDER BY failed DESC, run_id LIMIT 1) USING (run_id)
