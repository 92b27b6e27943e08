"""Jobs that rebuild clean tables from the raw tables in `source_dir`.

Each job writes to the warehouse at `warehouse_dir`, or to a new one in scratch space, and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemart.clean.build import build_clean, row_counts
from coursemart.sources.exports import read_raw_tables
from coursemart.sources.warehouse import Warehouse


def _rebuild_clean_table(
    name: str, spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return build_clean(
        Warehouse.open(spark, warehouse_dir), read_raw_tables(spark, source_dir), [name]
    )[name]


def clean_layer_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all seven clean tables and report raw, clean and flagged row counts."""
    raw = read_raw_tables(spark, source_dir)
    return row_counts(raw, build_clean(Warehouse.open(spark, warehouse_dir), raw))


def clean_courses(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed courses table, adding the year and season of each presentation."""
    return _rebuild_clean_table("courses", spark, source_dir, warehouse_dir)


def clean_assessments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed assessments table, flagging missing due dates and invalid weight totals."""
    return _rebuild_clean_table("assessments", spark, source_dir, warehouse_dir)


def clean_vle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed learning resources table, flagging unknown usage weeks."""
    return _rebuild_clean_table("vle", spark, source_dir, warehouse_dir)


def clean_student_info(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the standardized enrollments table, treating every student who unregistered as withdrawn."""
    return _rebuild_clean_table("student_info", spark, source_dir, warehouse_dir)


def clean_student_registration(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed registrations table, adding each enrollment's duration and completion status."""
    return _rebuild_clean_table(
        "student_registration", spark, source_dir, warehouse_dir
    )


def clean_student_assessment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed submissions table, flagging late submissions."""
    return _rebuild_clean_table("student_assessment", spark, source_dir, warehouse_dir)


def clean_student_vle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of clicks per student, resource and day, preserving the click total across all sessions."""
    return _rebuild_clean_table("student_vle", spark, source_dir, warehouse_dir)
