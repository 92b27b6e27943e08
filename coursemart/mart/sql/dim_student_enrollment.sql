SELECT row_number() OVER (
        ORDER BY id_student NULLS FIRST, code_module NULLS FIRST, code_presentation NULLS FIRST, gender NULLS FIRST,
            region NULLS FIRST, highest_education NULLS FIRST, imd_band NULLS FIRST, age_band NULLS FIRST,
            num_of_prev_attempts NULLS FIRST, studied_credits NULLS FIRST, disability NULLS FIRST,
            final_result NULLS FIRST, date_registration NULLS FIRST, date_unregistration NULLS FIRST
    ) AS student_enrollment_key,
    * EXCLUDE (has_missing_imd_band, had_withdrawal_corrected, enrollment_duration_days, completed_course)
FROM clean_student_info LEFT JOIN clean_student_registration USING (id_student, code_module, code_presentation)
