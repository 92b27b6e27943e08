-- The raw submissions, with each number that their text holds as a further column n_<name>.
SELECT *,
    try_cast(regexp_extract(id_assessment, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS n_assessment,
    try_cast(regexp_extract(id_student, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS n_student,
    try_cast(regexp_extract(date_submitted, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_submitted,
    try_cast(regexp_extract(is_banked, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_banked,
    try_cast(regexp_extract(score, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE)
        AS any_score,
    if(isfinite(any_score), any_score, NULL) AS n_score
FROM student_assessment
