SELECT * FROM mart_checks WHERE dataset = 'fact_activity'
