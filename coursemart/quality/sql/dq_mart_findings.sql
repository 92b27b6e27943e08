SELECT dataset, check_name, check_type, status, fail_count, total_count,
    round((100 * fail_pct)::DECIMAL(30, 12), 4)::DOUBLE AS fail_pct, metric_value, details
FROM dq_latest_results
WHERE layer = 'mart' AND status IN ('FAIL', 'WARN', 'INFO')
