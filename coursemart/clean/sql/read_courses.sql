-- The raw courses, with each number that their text holds as a further column n_<name>.
SELECT *,
    try_cast(regexp_extract(module_presentation_length, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_length,
    try_cast(regexp_extract(code_presentation[1:4], '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_year
FROM courses
