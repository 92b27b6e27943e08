-- What is left of the log when every write replaces earlier rows of the same check and run.
SELECT DISTINCT * FROM dq_check_results
QUALIFY executed_at = max(executed_at) OVER (PARTITION BY run_id, layer, dataset, check_name)
