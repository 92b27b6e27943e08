SELECT layer, dataset, check_name, metric_value, details
FROM dq_latest_results
WHERE check_type IN ('MEASURE', 'RECONCILIATION')
