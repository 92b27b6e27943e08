-- Every value of every source column of the raw tables.
SELECT 'courses' AS dataset, column_name, value
FROM courses UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
UNION ALL SELECT 'assessments', column_name, value
FROM assessments UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
UNION ALL SELECT 'vle', column_name, value
FROM vle UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
UNION ALL SELECT 'student_info', column_name, value
FROM student_info UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
UNION ALL SELECT 'student_registration', column_name, value
FROM student_registration UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
UNION ALL SELECT 'student_assessment', column_name, value
FROM student_assessment UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
UNION ALL SELECT 'student_vle', column_name, value
FROM student_vle UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
