WITH described AS (
    SELECT final_result = 'Withdrawn' AS withdrew, date_unregistration,
        COLUMNS(* EXCLUDE (student_enrollment_key, id_student, final_result, date_registration, date_unregistration))
            ::VARCHAR
    FROM dim_student_enrollment
)
SELECT attribute, value, count(*) AS enrollments, count(*) FILTER (withdrew) AS withdrawals,
    count(*) FILTER (withdrew) / count(*) AS withdrawal_rate,
    avg(date_unregistration) FILTER (withdrew) AS mean_unregistration_day
FROM described UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (withdrew, date_unregistration))))
GROUP BY ALL
