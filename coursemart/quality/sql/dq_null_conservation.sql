WITH counted (dataset, column_name, raw_sentinels, clean_nulls) AS (
    VALUES
    ('assessments', 'date', (SELECT count(*) FROM assessments WHERE date = '?'),
        (SELECT count(*) - count(due_day_offset) FROM clean_assessments)),
    ('vle', 'week_from', (SELECT count(*) FROM vle WHERE week_from = '?'),
        (SELECT count(*) - count(week_from) FROM clean_vle)),
    ('vle', 'week_to', (SELECT count(*) FROM vle WHERE week_to = '?'),
        (SELECT count(*) - count(week_to) FROM clean_vle)),
    ('student_info', 'imd_band', (SELECT count(*) FROM student_info WHERE imd_band = '?'),
        (SELECT count(*) - count(imd_band) FROM clean_student_info)),
    ('student_registration', 'date_registration',
        (SELECT count(*) FROM student_registration WHERE date_registration = '?'),
        (SELECT count(*) - count(date_registration) FROM clean_student_registration)),
    ('student_registration', 'date_unregistration',
        (SELECT count(*) FROM student_registration WHERE date_unregistration = '?'),
        (SELECT count(*) - count(date_unregistration) FROM clean_student_registration)),
    ('student_assessment', 'score', (SELECT count(*) FROM student_assessment WHERE score = '?'),
        (SELECT count(*) - count(score) FROM clean_student_assessment))
)
SELECT *, clean_nulls - raw_sentinels AS difference, if(difference = 0, 'PASS', 'FAIL') AS status FROM counted
