WITH paired AS (
    SELECT i.*, coalesce(r.date_unregistration <> '?', false) AS has_left, r.date_unregistration = '?' AS has_stayed
    FROM read_student_info i LEFT JOIN student_registration r USING (code_module, code_presentation, id_student)
)
SELECT n_student AS id_student, code_module, code_presentation, upper(gender) AS gender, region, highest_education,
    CASE p.imd_band WHEN '?' THEN NULL WHEN '10-20' THEN '10-20%' ELSE p.imd_band END AS imd_band,
    age_band, n_attempts AS num_of_prev_attempts, n_credits AS studied_credits, upper(disability) AS disability,
    if(has_left, 'Withdrawn', array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN split(p.final_result, ' ')], ' '))
        AS final_result,
    p.imd_band IS NOT DISTINCT FROM '?' AS has_missing_imd_band,
    coalesce(has_left AND p.final_result <> 'Withdrawn' OR has_stayed AND p.final_result = 'Withdrawn', false)
        AS had_withdrawal_corrected
FROM paired p
