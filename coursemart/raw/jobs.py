"""Jobs that profile the raw tables and summarize the load audits in `source_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemart.raw.audit import summarize_load_gates
from coursemart.raw.profile import count_categories, profile_columns, profile_keys
from coursemart.sources.exports import read_audit_history, read_raw_tables


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the row count, missing values, cardinality and numeric range of every source column."""
    return profile_columns(read_raw_tables(spark, source_dir))


def raw_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the value counts of each categorical column and whether each value is accepted."""
    return count_categories(read_raw_tables(spark, source_dir))


def raw_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate keys and rows in each raw table, distinguishing exact duplicates from conflicting rows."""
    return profile_keys(read_raw_tables(spark, source_dir))


def load_gate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quality gate result of every audited load, with the number of tables loaded twice."""
    return summarize_load_gates(read_audit_history(spark, source_dir))
