"""Quick not-null and uniqueness tests on key columns, to run after any change to a mart model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemart.mart.models import MODELS, STAR
from coursemart.quality.checks import CheckSuite, not_null, unique_surrogate_key
from coursemart.quality.runs import run_suites
from coursemart.schemas import ENROLLMENT_COLUMNS
from coursemart.sources.exports import Tables

# Every surrogate key gets both tests. These natural key columns are tested in addition.
_EXTRA_UNIQUE_COLUMNS = {"dim_assessment": ("id_assessment",)}
_EXTRA_NOT_NULL_COLUMNS = {"dim_student_enrollment": ENROLLMENT_COLUMNS}


def _build_model_suite(model: str) -> CheckSuite:
    unique_columns = (MODELS[model].key, *_EXTRA_UNIQUE_COLUMNS.get(model, ()))
    checks = (
        *(
            not_null(f"{column}.not_null", [column])
            for column in (*unique_columns, *_EXTRA_NOT_NULL_COLUMNS.get(model, ()))
        ),
        *(
            unique_surrogate_key(f"{column}.unique", column, count_null=False)
            for column in unique_columns
        ),
    )
    return CheckSuite("mart", model, checks)


def run_column_tests(spark: SparkSession, mart: Tables) -> DataFrame:
    """Return one row per model, column and test, with the count of null rows or duplicate values."""
    return run_suites(spark, map(_build_model_suite, STAR), {"mart": mart}).selectExpr(
        "dataset AS model",
        "split_part(check_name, '.', 1) AS column_name",
        "split_part(check_name, '.', 2) AS test",
        "fail_count AS failures",
        "status",
    )
