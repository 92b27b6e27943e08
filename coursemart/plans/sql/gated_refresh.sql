WITH stages AS (
    SELECT stage, stage_no, count(*) FILTER (status = 'FAIL') AS failed, count(*) FILTER (status = 'WARN') AS warned,
        min(dataset || '.' || check_name) FILTER (status = 'FAIL') AS first_failed
    FROM (VALUES ('raw', 1), ('clean', 2), ('mart', 3), ('analytics', 4)) AS plan (stage, stage_no)
    LEFT JOIN layer_runs ON layer = stage
    GROUP BY ALL
), reached AS (
    SELECT *, sum(failed) OVER (ORDER BY stage_no) = failed AS started FROM stages
)
SELECT stage, stage_no, if(NOT started, 'skipped', if(failed > 0, 'failed', 'passed')) AS outcome,
    if(started, failed, NULL) AS failed_checks, if(started, warned, NULL) AS warnings,
    if(started, first_failed, NULL) AS first_failure
FROM reached
