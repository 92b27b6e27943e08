"""Data quality checks for every layer, with a results log and reports."""
