SELECT * FROM clean_checks WHERE dataset = 'student_vle'
