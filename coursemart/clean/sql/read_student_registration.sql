-- The raw registrations, with each number that their text holds as a further column n_<name>.
SELECT *,
    try_cast(regexp_extract(id_student, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS n_student,
    try_cast(regexp_extract(date_registration, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_joined,
    try_cast(regexp_extract(date_unregistration, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_left
FROM student_registration
