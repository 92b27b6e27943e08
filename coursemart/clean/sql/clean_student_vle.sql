SELECT n_student AS id_student, code_module, code_presentation, n_site AS id_site, n_date AS date,
    try_cast(sum(n_clicks) AS BIGINT) AS sum_click, count(*) > 1 AS had_multiple_records
FROM read_student_vle
GROUP BY ALL
