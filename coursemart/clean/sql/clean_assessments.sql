SELECT n_assessment AS id_assessment, code_module, code_presentation, assessment_type, n_date AS due_day_offset,
    n_weight AS weight,
    date IS NOT DISTINCT FROM '?' AS has_missing_due_date,
    (code_module || code_presentation || assessment_type) IS NOT NULL
        AND coalesce(round(abs(sum(n_weight) OVER same_kind - 100), 9) > 0.01, false) AS has_invalid_weight_sum
FROM read_assessments
WINDOW same_kind AS (PARTITION BY code_module, code_presentation, assessment_type)
