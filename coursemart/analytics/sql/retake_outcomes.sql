WITH attempts AS (
    SELECT id_student, code_module, code_presentation, final_result
    FROM dim_student_enrollment
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND regexp_full_match(code_presentation, '[0-9]{4}[BJ]')
    QUALIFY student_enrollment_key
        = max(student_enrollment_key) OVER (PARTITION BY id_student, code_module, code_presentation)
)
SELECT a.code_module, a.code_presentation, a.final_result, count(*) AS students, count(b.id_student) AS returned,
    count(*) FILTER (b.final_result IN ('Pass', 'Distinction')) AS retake_passed,
    count(*) FILTER (b.final_result = 'Fail') AS retake_failed,
    count(*) FILTER (b.final_result = 'Withdrawn') AS retake_withdrawn,
    count(b.id_student) / count(*) AS return_rate
FROM attempts AS a
ASOF LEFT JOIN attempts AS b
    ON a.id_student = b.id_student AND a.code_module = b.code_module AND a.code_presentation < b.code_presentation
WHERE a.final_result IN ('Withdrawn', 'Fail')
GROUP BY ALL
