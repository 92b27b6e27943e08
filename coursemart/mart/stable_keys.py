"""Enrollment surrogate keys that are stable across loads.

Rebuilding the mart reassigns all enrollment keys. This registry assigns each key only once, so that facts
written against an earlier load stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.clean.tables import cast_raw_columns
from coursemart.operators.keys import with_dense_key
from coursemart.operators.staging import materialize
from coursemart.schemas import ENROLLMENT_COLUMNS
from coursemart.sources.files import temporary_folder
from coursemart.sources.warehouse import Warehouse

LAYER = "keys"
TABLE = "enrollment_keys"
KEY = "student_enrollment_key"


def merge_enrollments(
    warehouse: Warehouse, student_info: DataFrame, load_no: int
) -> DataFrame:
    """Upsert one load of raw enrollments into the key registry and return the registry.

    Existing enrollments keep their key and take the credits of their most recently ingested row. New ones get
    the next keys, ordered by student and course. Rows without a complete natural key are ignored. The merge
    is idempotent.
    """
    spark = warehouse.spark
    enrollments = (
        cast_raw_columns(student_info)
        .dropna(subset=ENROLLMENT_COLUMNS)
        .selectExpr(
            f"bigint(NULL) AS {KEY}",
            *ENROLLMENT_COLUMNS,
            "studied_credits",
            f"{load_no:d} AS first_load",
            f"{load_no:d} AS last_load",
            "_ingested_at",
        )
    )
    with warehouse.release(LAYER) as release, temporary_folder(
        spark, TABLE
    ) as staging_dir:
        if TABLE in release.tables:
            enrollments = enrollments.unionByName(release.read(TABLE))
        merged = materialize(
            _deduplicate_enrollments(enrollments), staging_dir / "merged"
        )
        max_key, insert_count = merged.selectExpr(
            f"coalesce(max({KEY}), 0)", f"count_if({KEY} IS NULL)"
        ).first()
        if insert_count:
            inserts = with_dense_key(
                merged.filter(F.isnull(KEY)).drop(KEY),
                KEY,
                ENROLLMENT_COLUMNS,
                max_key + 1,
            )
            merged = merged.filter(F.isnotnull(KEY)).unionByName(inserts)
        return release.replace(
            TABLE,
            merged,
            "One row per enrollment ever loaded, under a key that never changes.",
        )


def _deduplicate_enrollments(enrollments: DataFrame) -> DataFrame:
    merged = enrollments.groupBy(*ENROLLMENT_COLUMNS).agg(
        F.max(KEY).alias(KEY),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        F.max(F.struct("_ingested_at", "studied_credits")).alias("newest"),
    )
    return merged.select(
        KEY,
        *ENROLLMENT_COLUMNS,
        "newest.studied_credits",
        "first_load",
        "last_load",
        "newest._ingested_at",
    )
