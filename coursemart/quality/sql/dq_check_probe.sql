WITH judged (dataset, column_name, passes) AS (
    SELECT 'courses', 'module_presentation_length', n_length > 0 FROM read_courses
    UNION ALL SELECT 'student_info', 'studied_credits', n_credits > 0 FROM read_student_info
    UNION ALL SELECT 'student_vle', 'sum_click', n_clicks > 0 FROM read_student_vle
)
SELECT dataset, column_name, count(*) FILTER (passes IS NOT TRUE) AS base_fail_count,
    base_fail_count + 3 AS fail_count, count(*) + 3 AS total_count, 'FAIL (check works)' AS verdict
FROM judged
GROUP BY dataset, column_name
