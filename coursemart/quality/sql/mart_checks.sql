-- The scored checks of the mart. Each step is one row with a column per check, holding what the check found,
-- and in _total the sum that the dataset's reconciliation reports.
WITH on_enrollments AS (
    SELECT 'dim_student_enrollment' AS _dataset, count(*) AS _rows, NULL AS _total,
        (SELECT count(*) FROM (SELECT 1 FROM dim_student_enrollment GROUP BY student_enrollment_key HAVING count() > 1))
            AS unique_surrogate_key,
        count(DISTINCT (id_student, code_module, code_presentation)) FILTER (copies > 1) AS unique_natural_key,
        count(*) - count(code_module || code_presentation || id_student || student_enrollment_key) AS not_null_keys,
        abs(count(*) - (SELECT count(*) FROM clean_student_info)) AS rowcount_matches_clean,
        count(*) FILTER (final_result NOT IN ('Withdrawn', 'Fail', 'Pass', 'Distinction')) AS domain_final_result,
        count(*) FILTER (imd_band NOT IN (FROM imd_bands)) AS domain_imd_band_format,
        count(DISTINCT id_student) AS measure_distinct_students,
        (SELECT count(*) FROM dim_student_enrollment ANTI JOIN fact_activity USING (student_enrollment_key))
            AS measure_enrollments_with_zero_activity
    FROM (
        SELECT *, count(*) OVER (PARTITION BY id_student, code_module, code_presentation) AS copies
        FROM dim_student_enrollment
    )
), on_assessments AS (
    SELECT 'dim_assessment' AS _dataset, count(*) AS _rows, NULL AS _total,
        (SELECT count(*) FROM (SELECT 1 FROM dim_assessment GROUP BY assessment_key HAVING count() > 1))
            AS unique_surrogate_key,
        count(DISTINCT [id_assessment]) FILTER (copies > 1) AS unique_natural_key,
        count(*) - count(code_module || code_presentation || id_assessment || assessment_key) AS not_null_keys,
        abs(count(*) - (SELECT count(*) FROM clean_assessments)) AS rowcount_matches_clean,
        count(*) FILTER (assessment_type NOT IN ('TMA', 'CMA', 'Exam')) AS domain_assessment_type,
        (SELECT count(*) FROM dim_assessment ANTI JOIN fact_assessment USING (assessment_key))
            AS measure_assessments_with_no_submissions
    FROM (SELECT *, count(*) OVER (PARTITION BY id_assessment) AS copies FROM dim_assessment)
), on_sites AS (
    SELECT 'dim_site' AS _dataset, count(*) AS _rows, NULL AS _total,
        (SELECT count(*) FROM (SELECT 1 FROM dim_site GROUP BY site_key HAVING count() > 1)) AS unique_surrogate_key,
        count(DISTINCT [id_site]) FILTER (copies > 1) AS unique_natural_key,
        count(*) FILTER (site_key IS NULL OR id_site IS NULL) AS not_null_keys,
        abs(count(*) - (SELECT count(*) FROM clean_vle)) AS rowcount_matches_clean,
        count(*) FILTER (activity_type NOT IN (FROM activity_types)) AS domain_activity_type,
        (SELECT count(*) FROM dim_site ANTI JOIN fact_activity USING (site_key)) AS measure_sites_with_no_activity
    FROM (SELECT *, count(*) OVER (PARTITION BY id_site) AS copies FROM dim_site)
), on_submissions AS (
    SELECT 'fact_assessment' AS _dataset, count(*) AS _rows, sum(score) AS _total,
        (SELECT count(*) FROM (SELECT 1 FROM fact_assessment GROUP BY fact_assessment_key HAVING count() > 1))
            AS unique_surrogate_key,
        count(DISTINCT (f.student_enrollment_key, f.assessment_key)) FILTER (copies > 1) AS unique_declared_grain,
        count(*) - count(f.student_enrollment_key) AS fk_enrollment_not_null,
        count(*) - count(f.assessment_key) AS fk_assessment_not_null,
        count(*) - count(e.student_enrollment_key) AS fk_enrollment_resolves,
        count(*) - count(a.assessment_key) AS fk_assessment_resolves,
        abs(count(*) - (SELECT count(*) FROM clean_student_assessment)) AS rowcount_matches_clean,
        if(round(fsum(score), 2) = (SELECT round(fsum(score), 2) FROM clean_student_assessment), 0, 1)
            AS reconcile_score_total,
        count(*) FILTER (e.code_module <> a.code_module OR e.code_presentation <> a.code_presentation)
            AS conformance_module_agrees_both_paths,
        count(*) FILTER (is_banked = 1) AS measure_banked_scores,
        count(*) - count(score) AS measure_null_scores
    FROM (
        SELECT *, count(*) OVER (PARTITION BY student_enrollment_key, assessment_key) AS copies FROM fact_assessment
    ) f
    LEFT JOIN dim_student_enrollment e USING (student_enrollment_key)
    LEFT JOIN dim_assessment a USING (assessment_key)
), on_activity AS (
    SELECT 'fact_activity' AS _dataset, count(*) AS _rows, coalesce(sum(total_clicks), 0) AS _total,
        (SELECT count(*) FROM (SELECT 1 FROM fact_activity GROUP BY fact_activity_key HAVING count() > 1))
            AS unique_surrogate_key,
        count(DISTINCT (f.student_enrollment_key, f.site_key, activity_date)) FILTER (copies > 1)
            AS unique_declared_grain,
        count(*) - count(f.student_enrollment_key) AS fk_enrollment_not_null,
        count(*) - count(f.site_key) AS fk_site_not_null,
        count(*) - count(e.student_enrollment_key) AS fk_enrollment_resolves,
        count(*) - count(s.site_key) AS fk_site_resolves,
        abs(count(*) - (SELECT count(*) FROM clean_student_vle)) AS rowcount_matches_clean,
        count(*) - count(*) FILTER (total_clicks > 0) AS range_total_clicks_positive,
        abs(_total - (SELECT coalesce(sum(sum_click), 0) FROM clean_student_vle)) AS reconcile_clicks_vs_clean,
        count(*) FILTER (e.code_module <> s.code_module OR e.code_presentation <> s.code_presentation)
            AS conformance_module_agrees_both_paths
    FROM (
        SELECT *, count(*) OVER (PARTITION BY student_enrollment_key, site_key, activity_date) AS copies
        FROM fact_activity
    ) f
    LEFT JOIN dim_student_enrollment e USING (student_enrollment_key)
    LEFT JOIN dim_site s USING (site_key)
), across_layers AS (
    SELECT 'cross_layer' AS _dataset, (SELECT count(*) FROM fact_activity) AS _rows,
        coalesce(sum(n_clicks), 0) AS _total,
        abs(_total - (SELECT coalesce(sum(total_clicks), 0) FROM fact_activity)) AS clicks_raw_to_mart,
        abs((SELECT count(*) FROM student_info) - (SELECT count(*) FROM dim_student_enrollment))
            AS enrollments_raw_to_mart,
        abs((SELECT count(*) FROM student_assessment) - (SELECT count(*) FROM fact_assessment))
            AS submissions_raw_to_mart,
        abs((SELECT count(*) FROM assessments) - (SELECT count(*) FROM dim_assessment)) AS assessments_raw_to_mart,
        abs((SELECT count(*) FROM vle) - (SELECT count(*) FROM dim_site)) AS sites_raw_to_mart,
        (SELECT min(activity_date) FROM fact_activity) AS measure_activity_day_range,
        1 AS dim_course_exists
    FROM read_student_vle
), findings AS (
    FROM on_enrollments UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_assessments UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_sites UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_submissions UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM on_activity UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
    UNION ALL FROM across_layers UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS('^[a-z]')))
)
SELECT _dataset AS dataset, check_name,
    CASE WHEN check_name ^@ 'measure_' THEN 'INFO'
        WHEN found = 0 THEN 'PASS'
        WHEN check_name IN ('domain_imd_band_format', 'domain_activity_type', 'dim_course_exists') THEN 'WARN'
        ELSE 'FAIL' END AS status,
    if(status = 'INFO', 0, found)::BIGINT AS fail_count, _rows AS total_count,
    CASE WHEN status = 'INFO' THEN found
        WHEN check_name IN ('reconcile_score_total', 'reconcile_clicks_vs_clean', 'clicks_raw_to_mart') THEN _total
        END::DOUBLE AS metric_value
FROM findings
