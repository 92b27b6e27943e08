SELECT * FROM clean_checks WHERE dataset = 'assessments'
