SELECT s.n_assessment AS id_assessment, n_student AS id_student, n_submitted AS date_submitted, n_banked AS is_banked,
    n_score AS score, true AS is_submitted, coalesce(n_submitted > a.n_date, false) AS is_late_submission
FROM read_student_assessment s LEFT JOIN read_assessments a ON a.n_assessment = s.n_assessment
