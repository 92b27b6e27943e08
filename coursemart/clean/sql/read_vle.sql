-- The raw learning resources, with each number that their text holds as a further column n_<name>.
SELECT *,
    try_cast(regexp_extract(id_site, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS n_site,
    try_cast(regexp_extract(week_from, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_from,
    try_cast(regexp_extract(week_to, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS n_to
FROM vle
