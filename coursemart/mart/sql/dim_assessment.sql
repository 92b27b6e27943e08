SELECT row_number() OVER (
        ORDER BY id_assessment NULLS FIRST, code_module NULLS FIRST, code_presentation NULLS FIRST,
            assessment_type NULLS FIRST, due_day_offset NULLS FIRST, weight NULLS FIRST
    ) AS assessment_key, * EXCLUDE (has_missing_due_date, has_invalid_weight_sum)
FROM clean_assessments
