WITH owed_work AS (
    SELECT e.student_enrollment_key, a.weight, a.due_day_offset,
        NOT EXISTS (
            SELECT 1 FROM fact_assessment AS f
            WHERE f.assessment_key = a.assessment_key AND f.student_enrollment_key = e.student_enrollment_key
        ) AS is_missed
    FROM dim_student_enrollment AS e JOIN dim_assessment AS a USING (code_module, code_presentation)
    WHERE due_day_offset >= coalesce(date_registration, due_day_offset)
        AND (date_unregistration IS NULL OR due_day_offset < date_unregistration)
        AND a.assessment_key IN (SELECT assessment_key FROM fact_assessment)
)
SELECT student_enrollment_key, id_student, code_module, code_presentation, final_result,
    count(is_missed) AS owed, count(*) FILTER (is_missed) AS missed,
    coalesce(sum(weight) FILTER (is_missed), 0) AS missed_weight,
    min(due_day_offset) FILTER (is_missed) AS first_missed_day
FROM dim_student_enrollment LEFT JOIN owed_work USING (student_enrollment_key)
GROUP BY ALL
