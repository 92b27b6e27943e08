SELECT layer, dataset, check_name, metric_value, total_count, details FROM dq_latest_results WHERE severity = 'INFO'
