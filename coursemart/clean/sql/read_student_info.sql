-- The raw enrollments, with each number that their text holds as a further column n_<name>.
SELECT *,
    try_cast(regexp_extract(id_student, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS n_student,
    try_cast(regexp_extract(num_of_prev_attempts, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_attempts,
    try_cast(regexp_extract(studied_credits, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_credits
FROM student_info
