-- The scored checks of the clean tables. Each step is one row with a column per check, holding what the check found.
WITH on_courses AS (
    SELECT 'courses' AS _dataset, count(*) AS _rows,
        count(DISTINCT (code_module, code_presentation)) FILTER (copies > 1) AS unique_module_presentation,
        count(*) - count(code_module) AS not_null_code_module,
        count(*) - count(code_presentation) AS not_null_code_presentation,
        count(*) - count(module_presentation_length) AS not_null_module_presentation_length,
        count(*) FILTER (module_presentation_length < 1) AS range_module_presentation_length
    FROM (SELECT *, count(*) OVER (PARTITION BY code_module, code_presentation) AS copies FROM clean_courses)
), on_vle AS (
    SELECT 'vle' AS _dataset, count(*) AS _rows,
        count(DISTINCT [id_site]) FILTER (copies > 1) AS unique_id_site,
        count(*) - count(id_site) AS not_null_id_site,
        count(*) - count(activity_type) AS not_null_activity_type,
        count(*) FILTER (has_missing_week_boundaries = (week_from IS NOT NULL AND week_to IS NOT NULL))
            AS flag_has_missing_week_boundaries,
        (SELECT count(*) FROM clean_vle ANTI JOIN clean_courses USING (code_module, code_presentation))
            AS referential_to_courses,
        count(*) FILTER (has_missing_week_boundaries) AS measure_no_week_range
    FROM (SELECT *, count(*) OVER (PARTITION BY id_site) AS copies FROM clean_vle)
), on_assessments AS (
    SELECT 'assessments' AS _dataset, count(*) AS _rows,
        count(DISTINCT [id_assessment]) FILTER (copies > 1) AS unique_id_assessment,
        count(*) - count(id_assessment) AS not_null_id_assessment,
        count(*) - count(assessment_type) AS not_null_assessment_type,
        count(*) - count(weight) AS not_null_weight,
        count(*) FILTER (assessment_type NOT IN ('TMA', 'CMA', 'Exam')) AS domain_assessment_type,
        count(*) FILTER (weight < 0 OR weight > 100) AS range_weight,
        count(*) FILTER (has_missing_due_date = (due_day_offset IS NOT NULL)) AS flag_has_missing_due_date,
        (SELECT count(*) FROM clean_assessments ANTI JOIN clean_courses USING (code_module, code_presentation))
            AS referential_to_courses,
        count(*) FILTER (has_missing_due_date) AS measure_missing_due_date
    FROM (SELECT *, count(*) OVER (PARTITION BY id_assessment) AS copies FROM clean_assessments)
), on_student_info AS (
    SELECT 'student_info' AS _dataset, count(*) AS _rows,
        count(DISTINCT (code_module, code_presentation, id_student)) FILTER (copies > 1) AS unique_student_enrollment,
        count(*) - count(id_student) AS not_null_id_student,
        count(*) - count(final_result) AS not_null_final_result,
        count(*) FILTER (final_result NOT IN ('Withdrawn', 'Fail', 'Pass', 'Distinction')) AS domain_final_result,
        count(*) FILTER (has_missing_imd_band = (imd_band IS NOT NULL)) AS flag_has_missing_imd_band,
        count(*) FILTER (num_of_prev_attempts < 0) AS range_num_of_prev_attempts,
        count(*) FILTER (studied_credits < 1) AS range_studied_credits,
        (SELECT count(*) FROM clean_student_info ANTI JOIN clean_courses USING (code_module, code_presentation))
            AS referential_to_courses,
        count(*) FILTER (has_missing_imd_band) AS measure_missing_imd_band,
        count(DISTINCT id_student) AS measure_distinct_students
    FROM (
        SELECT *, count(*) OVER (PARTITION BY code_module, code_presentation, id_student) AS copies
        FROM clean_student_info
    )
), on_student_registration AS (
    SELECT 'student_registration' AS _dataset, count(*) AS _rows,
        count(DISTINCT (code_module, code_presentation, id_student)) FILTER (copies > 1) AS unique_student_enrollment,
        count(*) - count(id_student) AS not_null_id_student,
        count(*) - count(date_registration) AS not_null_date_registration,
        count(*) FILTER (completed_course = (date_unregistration IS NOT NULL)) AS flag_completed_course,
        count(*) FILTER (date_registration < -322 OR date_registration > 167) AS range_date_registration,
        count(*) FILTER (date_registration > date_unregistration) AS range_date_unregistration,
        (SELECT count(*) FROM clean_student_registration
            ANTI JOIN clean_student_info USING (code_module, code_presentation, id_student))
            AS referential_to_student_info,
        count(*) FILTER (completed_course) AS measure_completed_course
    FROM (
        SELECT *, count(*) OVER (PARTITION BY code_module, code_presentation, id_student) AS copies
        FROM clean_student_registration
    )
), on_student_assessment AS (
    SELECT 'student_assessment' AS _dataset, count(*) AS _rows,
        count(DISTINCT (id_assessment, id_student)) FILTER (copies > 1) AS unique_submission,
        count(*) - count(id_assessment) AS not_null_id_assessment,
        count(*) - count(id_student) AS not_null_id_student,
        count(*) FILTER (score < 0 OR score > 100) AS range_score,
        (SELECT count(*) FROM clean_student_assessment ANTI JOIN clean_assessments USING (id_assessment))
            AS referential_to_assessments,
        (SELECT count(*) FROM clean_student_assessment JOIN clean_assessments USING (id_assessment)
            ANTI JOIN clean_student_info USING (code_module, code_presentation, id_student))
            AS referential_to_student_info,
        count(*) - count(score) AS measure_missing_score,
        count(*) FILTER (is_banked = 1) AS measure_banked_scores
    FROM (SELECT *, count(*) OVER (PARTITION BY id_assessment, id_student) AS copies FROM clean_student_assessment)
), on_student_vle AS (
    SELECT 'student_vle' AS _dataset, count(*) AS _rows,
        count(DISTINCT (code_module, code_presentation, id_student, id_site, date)) FILTER (copies > 1)
            AS unique_student_site_date,
        count(*) - count(code_module || code_presentation || id_student || id_site || date) AS not_null_pk_components,
        count(*) - count(sum_click) AS not_null_sum_click,
        count(*) FILTER (sum_click < 0) AS range_sum_click,
        (SELECT count(*) FROM clean_student_vle ANTI JOIN clean_vle USING (id_site)) AS referential_to_vle,
        (SELECT count(*) FROM clean_student_vle
            ANTI JOIN clean_student_info USING (code_module, code_presentation, id_student))
            AS referential_to_student_info,
        count(*) FILTER (had_multiple_records) AS measure_multiple_records
    FROM (
        SELECT *, count(*) OVER (PARTITION BY code_module, code_presentation, id_student, id_site, date) AS copies
        FROM clean_student_vle
    )
), findings AS (
    FROM on_courses UNPIVOT (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_vle UNPIVOT (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_assessments UNPIVOT (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_student_info UNPIVOT (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_student_registration UNPIVOT (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_student_assessment UNPIVOT (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_student_vle UNPIVOT (found FOR check_name IN (COLUMNS('^[a-z]')))
)
SELECT _dataset AS dataset, check_name,
    CASE WHEN check_name ^@ 'measure_' THEN 'INFO'
        WHEN found = 0 OR check_name = 'not_null_date_registration' AND found <= 0.005 * _rows THEN 'PASS'
        WHEN check_name IN ('range_weight', 'range_num_of_prev_attempts', 'range_studied_credits', 'range_score',
            'range_date_registration', 'range_date_unregistration') THEN if(found <= 0.01 * _rows, 'PASS', 'WARN')
        ELSE 'FAIL' END AS status,
    if(status = 'INFO', 0, found) AS fail_count, _rows AS total_count,
    if(status = 'INFO', found, NULL)::DOUBLE AS metric_value
FROM findings
