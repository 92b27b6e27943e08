-- The scored checks of the raw layer. Each step is one row with a column per check, holding what the check found.
WITH on_courses AS (
    SELECT 'courses' AS _dataset, count(*) AS _rows,
        count(DISTINCT (code_module, code_presentation)) FILTER (copies > 1) AS unique_module_presentation,
        count(*) - count(code_module || code_presentation || module_presentation_length) AS not_null_all_columns,
        count(*) - count(*) FILTER (n_length > 0) AS range_length_positive
    FROM (SELECT *, count(*) OVER (PARTITION BY code_module, code_presentation) AS copies FROM read_courses)
), on_assessments AS (
    SELECT 'assessments' AS _dataset, count(*) AS _rows,
        count(DISTINCT [id_assessment]) FILTER (copies > 1) AS unique_id_assessment,
        count(*) - count(code_module || code_presentation || id_assessment || assessment_type || weight)
            AS not_null_structural,
        (SELECT count(*) FROM assessments ANTI JOIN courses USING (code_module, code_presentation)) AS fk_to_courses,
        count(*) - count(*) FILTER (assessment_type IN ('TMA', 'CMA', 'Exam')) AS domain_assessment_type,
        count(*) - count(*) FILTER (n_weight BETWEEN 0 AND 100) AS range_weight_0_100,
        count(*) FILTER (NOT undated AND n_date IS NULL) AS format_date_numeric,
        count(*) FILTER (undated AND assessment_type <> 'Exam') AS missing_date_only_on_exams,
        count(DISTINCT (code_module, code_presentation)) FILTER (round(coursework, 9) <> 100 OR round(exams, 9) <> 100)
            AS weight_sums_per_presentation,
        count(*) FILTER (undated) AS measure_missing_due_date
    FROM (
        SELECT *, count(*) OVER (PARTITION BY id_assessment) AS copies,
            trim(coalesce(date, ''), ' ') IN ('', '?') AS undated,
            coalesce(sum(n_weight) FILTER (assessment_type IN ('TMA', 'CMA')) OVER course, 0) AS coursework,
            coalesce(sum(n_weight) FILTER (assessment_type = 'Exam') OVER course, 0) AS exams
        FROM read_assessments
        WINDOW course AS (PARTITION BY code_module, code_presentation)
    )
), on_vle AS (
    SELECT 'vle' AS _dataset, count(*) AS _rows,
        count(DISTINCT [id_site]) FILTER (copies > 1) AS unique_id_site,
        count(*) - count(id_site || code_module || code_presentation || activity_type) AS not_null_structural,
        (SELECT count(*) FROM vle ANTI JOIN courses USING (code_module, code_presentation)) AS fk_to_courses,
        count(*) FILTER (activity_type NOT IN (FROM activity_types)) AS domain_activity_type,
        count(*) FILTER (n_from IS NULL AND trim(week_from, ' ') NOT IN ('', '?')
            OR n_to IS NULL AND trim(week_to, ' ') NOT IN ('', '?')) AS format_week_range_numeric,
        count(*) FILTER (n_from > n_to) AS consistency_week_from_le_week_to,
        count(*) FILTER (trim(coalesce(week_from, ''), ' ') IN ('', '?')) AS measure_no_week_range
    FROM (SELECT *, count(*) OVER (PARTITION BY id_site) AS copies FROM read_vle)
), on_student_info AS (
    SELECT 'student_info' AS _dataset, count(*) AS _rows,
        count(DISTINCT (code_module, code_presentation, id_student)) FILTER (copies > 1) AS unique_enrollment_grain,
        count(*) - count(code_module || code_presentation || id_student || gender || final_result)
            AS not_null_structural,
        (SELECT count(*) FROM student_info ANTI JOIN courses USING (code_module, code_presentation)) AS fk_to_courses,
        count(*) FILTER (gender NOT IN ('M', 'F')) AS domain_gender,
        count(*) FILTER (final_result NOT IN ('Withdrawn', 'Fail', 'Pass', 'Distinction')) AS domain_final_result,
        count(*) FILTER (disability NOT IN ('Y', 'N')) AS domain_disability,
        count(*) FILTER (age_band NOT IN ('0-35', '35-55', '55<=')) AS domain_age_band,
        count(*) FILTER (highest_education NOT IN ('No Formal quals', 'Lower Than A Level', 'A Level or Equivalent',
            'HE Qualification', 'Post Graduate Qualification')) AS domain_highest_education,
        count(*) FILTER (imd_band <> '?' AND imd_band NOT IN (FROM imd_bands)) AS domain_imd_band_format,
        count(*) - count(*) FILTER (n_attempts >= 0 AND n_credits >= 1) AS range_attempts_credits,
        count(*) FILTER (list_has_any(['', '?'],
            [trim(v, ' ') FOR v IN [gender, region, age_band, highest_education, disability, final_result]]))
            AS sentinel_in_required_categoricals,
        count(*) FILTER (trim(coalesce(imd_band, ''), ' ') IN ('', '?')) AS measure_missing_imd_band,
        count(DISTINCT id_student) AS measure_distinct_students
    FROM (
        SELECT *, count(*) OVER (PARTITION BY code_module, code_presentation, id_student) AS copies
        FROM read_student_info
    )
), on_student_registration AS (
    SELECT 'student_registration' AS _dataset, count(*) AS _rows,
        count(DISTINCT (code_module, code_presentation, id_student)) FILTER (copies > 1) AS unique_enrollment_grain,
        count(*) - count(code_module || code_presentation || id_student) AS not_null_keys,
        (SELECT count(*) FROM student_registration
            ANTI JOIN student_info USING (code_module, code_presentation, id_student)) AS fk_to_student_info,
        count(*) FILTER (NOT no_start AND n_joined IS NULL OR NOT no_end AND n_left IS NULL) AS format_dates_numeric,
        count(*) FILTER (n_left < n_joined) AS consistency_unreg_after_reg,
        count(*) FILTER (no_start) AS completeness_date_registration,
        count(*) FILTER (no_start AND no_end) AS completeness_both_dates_missing,
        count(*) FILTER (no_end) AS measure_never_unregistered
    FROM (
        SELECT *, count(*) OVER (PARTITION BY code_module, code_presentation, id_student) AS copies,
            trim(coalesce(date_registration, ''), ' ') IN ('', '?') AS no_start,
            trim(coalesce(date_unregistration, ''), ' ') IN ('', '?') AS no_end
        FROM read_student_registration
    )
), on_student_assessment AS (
    SELECT 'student_assessment' AS _dataset, count(*) AS _rows,
        count(DISTINCT (id_assessment, id_student)) FILTER (copies > 1) AS unique_submission_grain,
        count(*) - count(id_assessment || id_student || date_submitted) AS not_null_structural,
        (SELECT count(*) FROM student_assessment ANTI JOIN assessments USING (id_assessment)) AS fk_to_assessments,
        (SELECT count(DISTINCT [id_student]) FROM student_assessment ANTI JOIN student_info USING (id_student))
            AS fk_to_student,
        count(*) FILTER (is_banked NOT IN ('0', '1')) AS domain_is_banked,
        count(*) FILTER (NOT unmarked) - count(*) FILTER (n_score BETWEEN 0 AND 100) AS format_range_score,
        count(*) FILTER (unmarked) AS measure_missing_score,
        count(*) FILTER (is_banked = '1') AS measure_banked_scores
    FROM (
        SELECT *, count(*) OVER (PARTITION BY id_assessment, id_student) AS copies,
            trim(coalesce(score, ''), ' ') IN ('', '?') AS unmarked
        FROM read_student_assessment
    )
), on_student_vle AS (
    SELECT 'student_vle' AS _dataset, count(*) AS _rows,
        count(*) - count(code_module || code_presentation || id_student || id_site || date || sum_click)
            AS aggregation_key_complete,
        count(*) - count(*) FILTER (n_clicks > 0) AS range_sum_click_positive,
        count(*) FILTER (n_date IS NULL AND trim(date, ' ') NOT IN ('', '?')) AS format_date_numeric,
        (SELECT count(*) FROM student_vle ANTI JOIN vle USING (id_site)) AS fk_to_vle,
        (SELECT count(*) FROM student_vle ANTI JOIN student_info USING (code_module, code_presentation, id_student))
            AS fk_to_student_info,
        count(*) / nullif(count(DISTINCT (code_module, code_presentation, id_student, id_site, date)), 0)
            AS fanout_ratio_stable,
        sum(n_clicks)::DOUBLE AS reconciliation_total_clicks
    FROM read_student_vle
), on_cross_table AS (
    SELECT 'cross_table' AS _dataset, (SELECT count(*) FROM student_info) AS _rows,
        count(*) FILTER ((final_result = 'Withdrawn') = (trim(coalesce(date_unregistration, ''), ' ') IN ('', '?')))
            AS withdrawal_flag_agrees_with_date,
        count(*) - count(r._ingested_at) AS enrollment_keys_match_registration
    FROM student_info LEFT JOIN student_registration r USING (code_module, code_presentation, id_student)
), findings AS (
    FROM on_courses UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_assessments UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_vle UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_student_info UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_student_registration UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_student_assessment UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_student_vle UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_cross_table UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
), counted AS (
    SELECT *, regexp_matches(check_name, '^(measure|reconciliation)_') AS measures,
        CASE WHEN measures THEN 0 WHEN check_name = 'fanout_ratio_stable' THEN if(found > 2, 1, 0) ELSE found END
            ::BIGINT AS fail_count
    FROM findings
)
SELECT _dataset AS dataset, check_name,
    CASE WHEN measures THEN 'INFO'
        WHEN fail_count = 0 THEN 'PASS'
        WHEN check_name = 'completeness_date_registration' AND fail_count <= 0.005 * _rows THEN 'WARN'
        WHEN check_name = 'completeness_both_dates_missing' AND fail_count <= 0.001 * _rows THEN 'WARN'
        WHEN check_name IN ('weight_sums_per_presentation', 'domain_activity_type', 'domain_imd_band_format',
            'fanout_ratio_stable', 'withdrawal_flag_agrees_with_date') THEN 'WARN'
        ELSE 'FAIL' END AS status,
    fail_count, _rows AS total_count,
    if(measures OR check_name = 'fanout_ratio_stable', found, NULL)::DOUBLE AS metric_value
FROM counted
