-- The raw assessments, with each number that their text holds as a further column n_<name>.
SELECT *,
    try_cast(regexp_extract(id_assessment, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS n_assessment,
    try_cast(regexp_extract(date, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_date,
    try_cast(regexp_extract(weight, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE)
        AS any_weight,
    if(isfinite(any_weight), any_weight, NULL) AS n_weight
FROM assessments
