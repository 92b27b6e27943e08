-- Rows, highest key, unmatched rows and measure total of each table of the star schema.
SELECT 'fact_activity' AS table_name, count(*) AS row_count, max(fact_activity_key) AS max_key,
    count(*) - count(student_enrollment_key + site_key) AS unmatched_rows,
    coalesce(sum(total_clicks), 0)::DOUBLE AS measure_total
FROM fact_activity
UNION ALL SELECT 'fact_assessment', count(*), max(fact_assessment_key),
    count(*) - count(student_enrollment_key + assessment_key), coalesce(sum(score), 0)
FROM fact_assessment
UNION ALL SELECT 'dim_student_enrollment', count(*), max(student_enrollment_key), NULL, NULL FROM dim_student_enrollment
UNION ALL SELECT 'dim_assessment', count(*), max(assessment_key), NULL, NULL FROM dim_assessment
UNION ALL SELECT 'dim_site', count(*), max(site_key), NULL, NULL FROM dim_site
