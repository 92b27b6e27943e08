WITH split (dataset, identity, rest) AS (
    SELECT 'courses', [code_module, code_presentation], [module_presentation_length] FROM courses
    UNION ALL SELECT 'assessments', [id_assessment], [code_module, code_presentation, assessment_type, date, weight]
    FROM assessments
    UNION ALL SELECT 'vle', [id_site], [code_module, code_presentation, activity_type, week_from, week_to] FROM vle
    UNION ALL SELECT 'student_info', [code_module, code_presentation, id_student], [gender, region, highest_education,
        imd_band, age_band, num_of_prev_attempts, studied_credits, disability, final_result]
    FROM student_info
    UNION ALL SELECT 'student_registration', [code_module, code_presentation, id_student],
        [date_registration, date_unregistration]
    FROM student_registration
    UNION ALL SELECT 'student_assessment', [id_assessment, id_student], [date_submitted, is_banked, score]
    FROM student_assessment
    UNION ALL SELECT 'student_vle', [code_module, code_presentation, id_student, id_site, date], [sum_click]
    FROM student_vle
), grouped AS (
    SELECT dataset, identity, count(*) AS n, count(DISTINCT rest) AS kinds FROM split GROUP BY ALL
)
SELECT dataset, sum(n)::BIGINT AS row_count, count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
    count(*) FILTER (kinds > 1) AS disagreeing_keys, row_count - distinct_keys AS surplus_rows,
    row_count - sum(kinds)::BIGINT AS exact_copies, max(n) AS most_rows_per_key
FROM grouped
GROUP BY dataset
