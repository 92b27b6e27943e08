SELECT * FROM raw_checks WHERE dataset = 'assessments'
