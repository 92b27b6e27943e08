SELECT * FROM mart_checks WHERE dataset = 'dim_student_enrollment'
