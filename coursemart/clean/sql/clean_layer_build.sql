-- Raw, clean and flagged rows of each table.
SELECT 'courses' AS table_name, (SELECT count(*) FROM courses) AS raw_count, count(*) AS clean_count,
    NULL::BIGINT AS quality_flag_count
FROM clean_courses
UNION ALL SELECT 'assessments', (SELECT count(*) FROM assessments), count(*), count(*) FILTER (has_missing_due_date)
FROM clean_assessments
UNION ALL SELECT 'vle', (SELECT count(*) FROM vle), count(*), count(*) FILTER (has_missing_week_boundaries)
FROM clean_vle
UNION ALL SELECT 'student_info', (SELECT count(*) FROM student_info), count(*), count(*) FILTER (has_missing_imd_band)
FROM clean_student_info
UNION ALL SELECT 'student_registration', (SELECT count(*) FROM student_registration), count(*),
    count(*) FILTER (completed_course)
FROM clean_student_registration
UNION ALL SELECT 'student_assessment', (SELECT count(*) FROM student_assessment), count(*), NULL
FROM clean_student_assessment
UNION ALL SELECT 'student_vle', (SELECT count(*) FROM student_vle), count(*), count(*) FILTER (had_multiple_records)
FROM clean_student_vle
