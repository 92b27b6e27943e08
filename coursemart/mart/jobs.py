"""Jobs that build the star schema from the raw tables in `source_dir`.

Jobs that persist tables write to the warehouse at `warehouse_dir`, or to a new warehouse in scratch space.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.clean.tables import derive_clean
from coursemart.functions.times import timestamp_ntz_literal
from coursemart.mart.build import build_mart, derive_mart, table_totals
from coursemart.mart.drift import detect_key_drift
from coursemart.mart.models import DIMENSIONS, STAR
from coursemart.mart.stable_keys import merge_enrollments
from coursemart.quality.column_tests import run_column_tests
from coursemart.session import run_concurrently
from coursemart.sources.exports import LazyTables, Tables, read_raw_tables
from coursemart.sources.warehouse import Warehouse

# Default ingestion cutoff for jobs that compare an earlier snapshot of the raw tables with their current state.
DEFAULT_CUTOFF = datetime(2024, 1, 1)


def _rebuild_mart_tables(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, *names: str
) -> Tables:
    return build_mart(
        Warehouse.open(spark, warehouse_dir),
        derive_clean(read_raw_tables(spark, source_dir)),
        names,
    )


def mart_layer_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the three dimensions and two fact tables together, and return the totals of the written tables."""
    return table_totals(_rebuild_mart_tables(spark, source_dir, warehouse_dir, *STAR))


def mart_column_tests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema and run not-null and uniqueness tests on its key columns."""
    return run_column_tests(
        spark, _rebuild_mart_tables(spark, source_dir, warehouse_dir, *STAR)
    )


def dim_course(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the course dimension, including the presentation lengths needed to compare courses."""
    return _rebuild_mart_tables(spark, source_dir, warehouse_dir, "dim_course")[
        "dim_course"
    ]


def dim_student_enrollment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the enrollment dimension (demographics, result, registration days), keyed in student and course order."""
    return _rebuild_mart_tables(
        spark, source_dir, warehouse_dir, "dim_student_enrollment"
    )["dim_student_enrollment"]


def dim_assessment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the assessment dimension, with surrogate keys ordered by assessment ID."""
    return _rebuild_mart_tables(spark, source_dir, warehouse_dir, "dim_assessment")[
        "dim_assessment"
    ]


def dim_site(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the learning resource dimension, with surrogate keys ordered by site ID."""
    return _rebuild_mart_tables(spark, source_dir, warehouse_dir, "dim_site")[
        "dim_site"
    ]


def fact_activity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table of daily clicks by enrollment key and site key, along with both dimensions."""
    return _rebuild_mart_tables(spark, source_dir, warehouse_dir, "fact_activity")[
        "fact_activity"
    ]


def fact_assessment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table of submissions by enrollment key and assessment key, along with both dimensions."""
    return _rebuild_mart_tables(spark, source_dir, warehouse_dir, "fact_assessment")[
        "fact_assessment"
    ]


def mart_key_drift(
    spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Count the fact rows as of `cutoff` whose keys would reference the wrong row in the current dimensions."""
    raw = read_raw_tables(spark, source_dir)
    snapshot = LazyTables(
        raw,
        lambda name: raw[name].filter(
            F.col("_ingested_at") < timestamp_ntz_literal(cutoff)
        ),
    )
    builds = {"old": (snapshot, STAR), "new": (raw, DIMENSIONS)}
    return detect_key_drift(
        **run_concurrently(
            spark, lambda version: derive_mart(spark, *builds[version]), builds
        )
    )


def enrollment_key_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert two loads into the enrollment key registry: the rows ingested before `cutoff`, then the rest.

    The second load is merged twice to simulate a retry. The merge is idempotent, so the retry changes nothing.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    enrollments = read_raw_tables(spark, source_dir)["student_info"]
    is_before_cutoff = F.col("_ingested_at") < timestamp_ntz_literal(cutoff)
    merge_enrollments(warehouse, enrollments.filter(is_before_cutoff), load_no=1)
    merge_enrollments(warehouse, enrollments.filter(~is_before_cutoff), load_no=2)
    return merge_enrollments(
        warehouse, enrollments.filter(~is_before_cutoff), load_no=2
    ).drop("_ingested_at")
