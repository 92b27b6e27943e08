WITH newest AS (
    SELECT n_student, code_module, code_presentation, n_credits,
        min(if(_ingested_at < '2024-01-01', 1, 2)) OVER enrollment AS first_load,
        max(if(_ingested_at < '2024-01-01', 1, 2)) OVER enrollment AS last_load
    FROM read_student_info
    WHERE n_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
    WINDOW enrollment AS (PARTITION BY n_student, code_module, code_presentation)
    QUALIFY row_number() OVER (enrollment ORDER BY _ingested_at DESC, n_credits DESC NULLS LAST) = 1
)
SELECT row_number() OVER (ORDER BY first_load, n_student, code_module, code_presentation) AS student_enrollment_key,
    n_student AS id_student, code_module, code_presentation, n_credits AS studied_credits, first_load, last_load
FROM newest
