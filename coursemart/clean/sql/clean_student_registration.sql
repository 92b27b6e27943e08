SELECT n_student AS id_student, code_module, code_presentation, n_joined AS date_registration,
    n_left AS date_unregistration, try_cast(n_left::BIGINT - n_joined AS INT) AS enrollment_duration_days,
    r.date_unregistration IS NOT DISTINCT FROM '?' AS completed_course
FROM read_student_registration r
