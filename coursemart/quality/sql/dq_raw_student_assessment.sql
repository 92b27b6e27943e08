SELECT * FROM raw_checks WHERE dataset = 'student_assessment'
