SELECT * FROM mart_checks WHERE dataset = 'cross_layer'
