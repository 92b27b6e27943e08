WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY code_module, code_presentation) AS enrollments FROM dim_student_enrollment
), weeks AS (
    SELECT code_module, code_presentation, enrollments,
        if(date_unregistration < 0, 0, date_unregistration // 7 + 1)::BIGINT AS course_week_number,
        count(*) AS withdrawals
    FROM members
    WHERE final_result = 'Withdrawn' AND date_unregistration IS NOT NULL
    GROUP BY ALL
)
SELECT code_module, code_presentation, course_week_number, withdrawals,
    sum(withdrawals) OVER so_far::BIGINT AS cumulative_withdrawals, enrollments,
    1 - sum(withdrawals) OVER so_far / enrollments AS share_remaining
FROM weeks
WINDOW so_far AS (PARTITION BY code_module, code_presentation ORDER BY course_week_number)
