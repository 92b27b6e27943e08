SELECT * FROM clean_checks WHERE dataset IN ('courses', 'vle')
