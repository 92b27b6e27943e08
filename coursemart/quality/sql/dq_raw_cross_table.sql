SELECT * FROM raw_checks WHERE dataset = 'cross_table'
