"""The clean layer: typed, standardized copies of the raw tables with data quality flags."""
