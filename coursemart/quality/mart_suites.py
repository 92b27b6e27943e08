"""Mart layer checks: validate star schema integrity and reconcile totals with the upstream layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.functions.text import pack_columns
from coursemart.mart.models import MODELS, NATURAL_KEYS, enrollment_join_keys
from coursemart.operators.relations import hint_small_table, find_orphan_keys
from coursemart.quality.checks import (
    Check,
    CheckMeasurement,
    CheckContext,
    CheckSuite,
    accepted,
    forbid,
    measure,
    not_null,
    unique,
    unique_surrogate_key,
)
from coursemart.quality.clean_suites import CLEAN_CLICK_TOTAL
from coursemart.quality.raw_suites import RAW_CLICK_TOTAL
from coursemart.quality.scoring import INFO, WARN
from coursemart.schemas import COURSE_COLUMNS, ENROLLMENT_KEY

_MART_CLICK_TOTAL = "sum(CAST(total_clicks AS DECIMAL(20)))"


def _check_row_count_matches(
    name: str, table: str, source_layer: str, source_table: str
) -> Check:
    def compute(scope: CheckContext) -> CheckMeasurement:
        return CheckMeasurement(
            f"abs({scope.figure(of=scope.tables[table])} - {scope.figure(of=scope.layers[source_layer][source_table])})"
        )

    details = f"{table} must have as many rows as {source_layer} {source_table}; more mean that a join has multiplied them."
    return Check(name, "RECONCILIATION", compute, details)


def _count_rows_by_key(scope: CheckContext, fact_table: str, key: str) -> DataFrame:
    """Return a fact table's `row_count` per value of one of its two foreign keys. Both keys share a single scan.

    Enrollment counts have one row per `course`, which is resolved through the fact table's other dimension.
    """
    dim_table = MODELS[fact_table].dimensions[1]
    dim_key = MODELS[dim_table].key

    def build_key_counts() -> DataFrame:
        courses_df = (
            scope.tables[dim_table]
            .groupBy(dim_key)
            .agg(F.min(F.expr(pack_columns(COURSE_COLUMNS))).alias("course"))
        )
        fact_df = scope.tables[fact_table].join(
            hint_small_table(courses_df), dim_key, "left"
        )
        return fact_df.groupingSets(
            [[ENROLLMENT_KEY, "course"], [dim_key]], ENROLLMENT_KEY, "course", dim_key
        ).agg(
            F.count("*").alias("row_count"),
            (F.grouping(dim_key) == 1).alias("by_enrollment"),
        )

    return scope.summary(f"{fact_table}_keys", build_key_counts).filter(
        F.col("by_enrollment") == (key == ENROLLMENT_KEY)
    )


def _measure_unreferenced_keys(
    name: str, key: str, fact_table: str, details: str
) -> Check:
    def compute(scope: CheckContext) -> CheckMeasurement:
        fact_df = scope.tables[fact_table]
        join_keys = enrollment_join_keys(fact_df) if key == ENROLLMENT_KEY else [key]
        referenced_keys_df = (
            _count_rows_by_key(scope, fact_table, key)
            if ENROLLMENT_KEY in fact_df.columns
            else fact_df
        )
        return CheckMeasurement(
            metric_value=scope.rows_behind(
                find_orphan_keys(scope.rows, join_keys, referenced_keys_df)
            )
        )

    return Check(name, "MEASURE", compute, details, INFO)


def _check_foreign_key(name: str, fact_table: str, dim_table: str) -> Check:
    key = MODELS[dim_table].key

    def compute(scope: CheckContext) -> CheckMeasurement:
        return CheckMeasurement(
            scope.rows_behind(
                _count_rows_by_key(scope, fact_table, key).join(
                    scope.tables[dim_table], key, "left_anti"
                )
            )
        )

    return Check(
        name, "REFERENTIAL", compute, f"Every ({key}) must occur in {dim_table}."
    )


def _check_course_consistency(fact_table: str) -> Check:
    def compute(scope: CheckContext) -> CheckMeasurement:
        enrollments_df = scope.tables["dim_student_enrollment"].selectExpr(
            ENROLLMENT_KEY, f"{pack_columns(COURSE_COLUMNS)} AS enrolled_in"
        )
        joined_df = _count_rows_by_key(scope, fact_table, ENROLLMENT_KEY).join(
            enrollments_df, ENROLLMENT_KEY
        )
        return CheckMeasurement(
            scope.rows_behind(joined_df.filter("course != enrolled_in"))
        )

    details = f"A fact must lead to the same course through {MODELS[fact_table].dimensions[1]} as through its enrollment."
    return Check(
        "conformance_module_agrees_both_paths", "CONSISTENCY", compute, details
    )


def _abs_diff_sql(left: str, right: str) -> str:
    return f"try_cast(abs(coalesce({left}, 0) - coalesce({right}, 0)) AS BIGINT)"


def _reconcile_clicks_with_clean(scope: CheckContext) -> CheckMeasurement:
    mart_clicks = scope.figure(_MART_CLICK_TOTAL)
    clean_clicks = scope.figure(
        CLEAN_CLICK_TOTAL, of=scope.layers["clean"]["student_vle"]
    )
    return CheckMeasurement(
        _abs_diff_sql(mart_clicks, clean_clicks),
        metric_value=f"coalesce({mart_clicks}, 0)",
    )


def _reconcile_clicks_with_raw(scope: CheckContext) -> CheckMeasurement:
    raw_clicks = scope.figure(RAW_CLICK_TOTAL, of=scope.layers["raw"]["student_vle"])
    return CheckMeasurement(
        _abs_diff_sql(scope.figure(_MART_CLICK_TOTAL), raw_clicks),
        metric_value=f"coalesce({raw_clicks}, 0)",
    )


def _reconcile_scores_with_clean(scope: CheckContext) -> CheckMeasurement:
    # Sum as decimals: over billions of rows, floating-point sums of the same scores differ in the second decimal place.
    decimal_sum_sql = "round(sum(try_cast(score AS DECIMAL(28, 8))), 2)"
    totals_match = f"{scope.figure(decimal_sum_sql)} = {scope.figure(decimal_sum_sql, of=scope.layers['clean']['student_assessment'])}"
    return CheckMeasurement(
        f"if({totals_match}, 0, 1)", metric_value=scope.figure("sum(score)")
    )


def _build_dimension_suite(
    table: str, source_table: str, *checks: Check, also_required: tuple[str, ...] = ()
) -> CheckSuite:
    surrogate_key = MODELS[table].key
    natural_key = NATURAL_KEYS[table]
    common_checks = (
        unique_surrogate_key("unique_surrogate_key", surrogate_key),
        unique("unique_natural_key", natural_key),
        not_null("not_null_keys", [surrogate_key, *natural_key, *also_required]),
        _check_row_count_matches(
            "rowcount_matches_clean", table, "clean", source_table
        ),
    )
    return CheckSuite("mart", table, common_checks + checks)


def _build_fact_suite(
    table: str,
    source_table: str,
    dimension: str,
    *checks: Check,
    grain: tuple[str, ...] = (),
) -> CheckSuite:
    """Build the suite for a fact table with foreign keys to the enrollment dimension and `dim_<dimension>`."""

    def count_rows(scope: CheckContext) -> int:
        return (
            _count_rows_by_key(scope, table, f"{dimension}_key")
            .agg(F.sum("row_count"))
            .first()[0]
            or 0
        )

    common_checks = (
        unique_surrogate_key("unique_surrogate_key", MODELS[table].key),
        unique(
            "unique_declared_grain",
            [ENROLLMENT_KEY, f"{dimension}_key", *grain],
            count_rows,
        ),
        not_null("fk_enrollment_not_null", [ENROLLMENT_KEY]),
        not_null(f"fk_{dimension}_not_null", [f"{dimension}_key"]),
        _check_foreign_key("fk_enrollment_resolves", table, "dim_student_enrollment"),
        _check_foreign_key(f"fk_{dimension}_resolves", table, f"dim_{dimension}"),
        _check_course_consistency(table),
        _check_row_count_matches(
            "rowcount_matches_clean", table, "clean", source_table
        ),
    )
    return CheckSuite("mart", table, common_checks + checks)


DIM_STUDENT_ENROLLMENT = _build_dimension_suite(
    "dim_student_enrollment",
    "student_info",
    accepted("final_result"),
    accepted("imd_band", "domain_imd_band_format", severity=WARN),
    measure(
        "measure_distinct_students",
        "count(DISTINCT id_student)",
        "People behind the enrollments.",
    ),
    _measure_unreferenced_keys(
        "measure_enrollments_with_zero_activity",
        ENROLLMENT_KEY,
        "fact_activity",
        "Enrollments that an inner join to the activity would lose.",
    ),
)

DIM_ASSESSMENT = _build_dimension_suite(
    "dim_assessment",
    "assessments",
    accepted("assessment_type"),
    _measure_unreferenced_keys(
        "measure_assessments_with_no_submissions",
        "assessment_key",
        "fact_assessment",
        "Assessments nobody took.",
    ),
    also_required=COURSE_COLUMNS,
)

DIM_SITE = _build_dimension_suite(
    "dim_site",
    "vle",
    accepted("activity_type", severity=WARN),
    _measure_unreferenced_keys(
        "measure_sites_with_no_activity",
        "site_key",
        "fact_activity",
        "Resources nobody opened.",
    ),
)

FACT_ASSESSMENT = _build_fact_suite(
    "fact_assessment",
    "student_assessment",
    "assessment",
    Check(
        "reconcile_score_total",
        "RECONCILIATION",
        _reconcile_scores_with_clean,
        "Scores add up as in the clean layer.",
    ),
    measure(
        "measure_banked_scores",
        "count_if(is_banked = 1)",
        "Scores carried over from an earlier attempt.",
    ),
    measure(
        "measure_null_scores",
        "count_if(score IS NULL)",
        "Submissions that have no mark.",
    ),
)

FACT_ACTIVITY = _build_fact_suite(
    "fact_activity",
    "student_vle",
    "site",
    forbid(
        "range_total_clicks_positive",
        "RANGE",
        "(total_clicks > 0) IS NOT TRUE",
        "An active day has a click.",
    ),
    Check(
        "reconcile_clicks_vs_clean",
        "RECONCILIATION",
        _reconcile_clicks_with_clean,
        "Clicks add up as in the clean layer.",
    ),
    grain=("activity_date",),
)

CROSS_LAYER = CheckSuite(
    "mart",
    "cross_layer",
    (
        Check(
            "clicks_raw_to_mart",
            "RECONCILIATION",
            _reconcile_clicks_with_raw,
            "Every raw click is in the mart once.",
        ),
        _check_row_count_matches(
            "enrollments_raw_to_mart", "dim_student_enrollment", "raw", "student_info"
        ),
        _check_row_count_matches(
            "submissions_raw_to_mart", "fact_assessment", "raw", "student_assessment"
        ),
        _check_row_count_matches(
            "assessments_raw_to_mart", "dim_assessment", "raw", "assessments"
        ),
        _check_row_count_matches("sites_raw_to_mart", "dim_site", "raw", "vle"),
        measure(
            "measure_activity_day_range",
            "min(activity_date)",
            "The earliest course day with activity.",
        ),
        Check(
            "dim_course_exists",
            "REFERENTIAL",
            lambda scope: CheckMeasurement(
                "0" if "dim_course" in scope.tables else "1"
            ),
            "Without dim_course the mart doesn't know how long its courses last.",
            WARN,
        ),
    ),
    subject=lambda mart_tables: mart_tables["fact_activity"],
)

ALL = (
    DIM_STUDENT_ENROLLMENT,
    DIM_ASSESSMENT,
    DIM_SITE,
    FACT_ASSESSMENT,
    FACT_ACTIVITY,
    CROSS_LAYER,
)
