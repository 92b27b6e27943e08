WITH handed_in AS (
    SELECT *, is_banked IS DISTINCT FROM 1 AS earned, date_submitted::BIGINT - due_day_offset AS days_late
    FROM dim_assessment LEFT JOIN fact_assessment USING (assessment_key)
)
SELECT assessment_key, id_assessment, code_module, code_presentation, assessment_type,
    count(fact_assessment_key) AS submissions, count(*) FILTER (NOT earned) AS banked,
    count(*) FILTER (earned AND days_late > 0) AS late,
    avg(days_late) FILTER (earned AND days_late > 0) AS mean_days_late, avg(score) FILTER (earned) AS mean_earned_score
FROM handed_in
GROUP BY ALL
