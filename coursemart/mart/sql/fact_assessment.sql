SELECT row_number() OVER (
        ORDER BY student_enrollment_key NULLS FIRST, assessment_key NULLS FIRST, date_submitted NULLS FIRST,
            is_banked NULLS FIRST, score NULLS FIRST
    ) AS fact_assessment_key, student_enrollment_key, assessment_key, date_submitted, is_banked, score
FROM clean_student_assessment
LEFT JOIN dim_assessment USING (id_assessment)
LEFT JOIN dim_student_enrollment USING (id_student, code_module, code_presentation)
