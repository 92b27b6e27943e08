SELECT row_number() OVER (
        ORDER BY student_enrollment_key NULLS FIRST, site_key NULLS FIRST, date NULLS FIRST, sum_click NULLS FIRST
    ) AS fact_activity_key, student_enrollment_key, site_key, date AS activity_date, sum_click AS total_clicks
FROM clean_student_vle
LEFT JOIN dim_student_enrollment USING (id_student, code_module, code_presentation)
LEFT JOIN dim_site USING (id_site, code_module, code_presentation)
