SELECT dataset, column_name, value, count(*) AS row_count,
    CASE column_name
        WHEN 'assessment_type' THEN value IN ('TMA', 'CMA', 'Exam')
        WHEN 'activity_type' THEN value IN (FROM activity_types)
        WHEN 'gender' THEN value IN ('M', 'F')
        WHEN 'disability' THEN value IN ('Y', 'N')
        WHEN 'age_band' THEN value IN ('0-35', '35-55', '55<=')
        WHEN 'final_result' THEN value IN ('Withdrawn', 'Fail', 'Pass', 'Distinction')
        WHEN 'imd_band' THEN value IN (FROM imd_bands)
        WHEN 'highest_education' THEN value IN ('No Formal quals', 'Lower Than A Level', 'A Level or Equivalent',
            'HE Qualification', 'Post Graduate Qualification')
    END AS is_accepted
FROM raw_cells
WHERE column_name IN ('code_module', 'code_presentation', 'assessment_type', 'activity_type', 'gender', 'disability',
    'age_band', 'final_result', 'imd_band', 'highest_education', 'region', 'is_banked')
GROUP BY dataset, column_name, value
