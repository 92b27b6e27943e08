-- The row count of each layer and dataset at its last check.
WITH logged AS (
    SELECT *, max(executed_at) OVER (PARTITION BY layer, dataset, run_id) AS run_at,
        max(executed_at) OVER (PARTITION BY layer, dataset) AS last_at
    FROM dq_check_results
    WHERE check_type <> 'VOLUME'
)
SELECT layer, dataset, max(total_count) AS baseline FROM logged WHERE run_at = last_at GROUP BY ALL
