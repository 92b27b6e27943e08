SELECT n_site AS id_site, code_module, code_presentation, activity_type, n_from AS week_from, n_to AS week_to,
    list_contains([v.week_from, v.week_to], '?') IS TRUE AS has_missing_week_boundaries
FROM read_vle v
