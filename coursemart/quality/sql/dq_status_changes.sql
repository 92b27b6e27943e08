WITH timed AS (
    SELECT *, max(executed_at) OVER (PARTITION BY layer, run_id) AS run_at FROM dq_check_results
), aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY layer ORDER BY run_at DESC) AS age FROM timed
), verdicts AS (
    SELECT * FROM aged
    QUALIFY row_number() OVER (
        PARTITION BY layer, dataset, check_name, age
        ORDER BY executed_at DESC, list_position(['FAIL', 'WARN', 'PASS', 'INFO'], status) NULLS LAST, status
    ) = 1
), compared AS (
    SELECT layer, dataset, check_name,
        max(status) FILTER (age = 2) AS previous_status, max(status) FILTER (age = 1) AS latest_status
    FROM verdicts
    GROUP BY ALL
), run_times AS (
    SELECT layer, max(run_at) FILTER (age = 2) AS previous_run_at, max(run_at) AS latest_run_at FROM aged GROUP BY layer
)
SELECT compared.*,
    CASE
        WHEN latest_status IS NULL THEN 'not_run'
        WHEN latest_status = 'FAIL' THEN if(previous_status = 'WARN', 'worse', 'new_problem')
        WHEN latest_status = 'WARN' THEN if(previous_status = 'FAIL', 'better', 'new_problem')
        ELSE if(latest_status = 'PASS' AND previous_status IN ('FAIL', 'WARN'), 'fixed', 'other')
    END AS change,
    previous_run_at, latest_run_at
FROM compared JOIN run_times USING (layer)
WHERE previous_run_at IS NOT NULL AND previous_status IS DISTINCT FROM latest_status
