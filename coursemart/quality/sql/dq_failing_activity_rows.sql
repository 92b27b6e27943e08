WITH flagged AS (
    SELECT code_module, code_presentation, id_student, id_site, date, sum_click, _source_file AS source_file,
        (code_module || code_presentation || id_student || id_site || date || sum_click) IS NULL AS incomplete,
        coalesce(n_clicks < 1, true) AS bad_clicks,
        n_date IS NULL AND trim(coalesce(date, ''), ' ') NOT IN ('', '?') AS bad_date,
        NOT EXISTS (FROM vle v WHERE v.id_site = s.id_site) AS unknown_site,
        NOT EXISTS (
            FROM student_info i
            WHERE i.id_student = s.id_student AND i.code_module = s.code_module
                AND i.code_presentation = s.code_presentation
        ) AS unknown_enrollment
    FROM read_student_vle s
)
SELECT * FROM flagged WHERE incomplete OR bad_clicks OR bad_date OR unknown_site OR unknown_enrollment
