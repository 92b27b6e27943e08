-- The raw sessions, with each number that their text holds as a further column n_<name>.
SELECT *,
    try_cast(regexp_extract(id_student, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS n_student,
    try_cast(regexp_extract(id_site, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS n_site,
    try_cast(regexp_extract(date, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_date,
    try_cast(regexp_extract(sum_click, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS n_clicks
FROM student_vle
