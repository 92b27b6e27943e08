SELECT * FROM mart_checks WHERE dataset IN ('dim_assessment', 'dim_site')
