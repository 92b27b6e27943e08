WITH cells (model, column_name, identifies, value) AS (
    SELECT 'dim_student_enrollment', 'student_enrollment_key', true, student_enrollment_key::VARCHAR
    FROM dim_student_enrollment
    UNION ALL SELECT 'dim_student_enrollment', 'id_student', false, id_student::VARCHAR FROM dim_student_enrollment
    UNION ALL SELECT 'dim_student_enrollment', 'code_module', false, code_module FROM dim_student_enrollment
    UNION ALL SELECT 'dim_student_enrollment', 'code_presentation', false, code_presentation FROM dim_student_enrollment
    UNION ALL SELECT 'dim_assessment', 'assessment_key', true, assessment_key::VARCHAR FROM dim_assessment
    UNION ALL SELECT 'dim_assessment', 'id_assessment', true, id_assessment::VARCHAR FROM dim_assessment
    UNION ALL SELECT 'dim_site', 'site_key', true, site_key::VARCHAR FROM dim_site
    UNION ALL SELECT 'fact_assessment', 'fact_assessment_key', true, fact_assessment_key::VARCHAR FROM fact_assessment
    UNION ALL SELECT 'fact_activity', 'fact_activity_key', true, fact_activity_key::VARCHAR FROM fact_activity
), counted AS (
    SELECT *, count(*) AS times FROM cells GROUP BY ALL
), tested (model, column_name, test, failures) AS (
    SELECT model, column_name, 'not_null', sum(if(value IS NULL, times, 0))::BIGINT FROM counted GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'unique', count(value) FILTER (times > 1) FROM counted WHERE identifies GROUP BY ALL
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM tested
