SELECT * FROM dq_check_results
QUALIFY max(executed_at) OVER (PARTITION BY layer, run_id) = max(executed_at) OVER (PARTITION BY layer)
