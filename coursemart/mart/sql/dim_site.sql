SELECT row_number() OVER (
        ORDER BY id_site NULLS FIRST, code_module NULLS FIRST, code_presentation NULLS FIRST,
            activity_type NULLS FIRST, week_from NULLS FIRST, week_to NULLS FIRST
    ) AS site_key, * EXCLUDE (has_missing_week_boundaries)
FROM clean_vle
