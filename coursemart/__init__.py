"""A learning-analytics warehouse on PySpark: raw, clean, mart and analytics layers with data quality gates."""

__version__ = "0.1.0"
