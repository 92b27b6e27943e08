WITH earned AS (
    SELECT * FROM fact_assessment WHERE is_banked IS DISTINCT FROM 1
), counted AS (
    SELECT code_module, assessment_type, count(fact_assessment_key) AS submissions,
        count(fact_assessment_key) - count(score) AS unscored, count(*) FILTER (score < 40) AS failed
    FROM dim_assessment LEFT JOIN earned USING (assessment_key)
    GROUP BY ALL
), rated AS (
    SELECT *, failed / nullif(submissions - unscored, 0) AS failure_rate,
        (failed + unscored) / nullif(submissions, 0) AS failure_rate_with_unscored
    FROM counted
)
SELECT *, if(failure_rate IS NULL, NULL, 1 + (SELECT count(*) FROM rated r WHERE r.failure_rate > rated.failure_rate))
    AS failure_rank
FROM rated
