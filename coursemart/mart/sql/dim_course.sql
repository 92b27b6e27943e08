SELECT row_number() OVER (
        ORDER BY code_module NULLS FIRST, code_presentation NULLS FIRST, module_presentation_length NULLS FIRST
    ) AS course_key, *
FROM clean_courses
