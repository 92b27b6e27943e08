SELECT code_module, code_presentation, n_length AS module_presentation_length, n_year AS presentation_year,
    code_presentation[5:5] AS presentation_season
FROM read_courses
