SELECT layer, check_name, status, metric_value, details
FROM dq_latest_results
WHERE check_name IN ('reconciliation_total_clicks', 'clicks_raw_to_mart')
