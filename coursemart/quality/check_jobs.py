"""Data quality jobs for the raw tables in `source_dir` and the clean and mart tables derived from them.

Dataset-level jobs return one row per check and persist nothing. Layer-level jobs also log their results to the
warehouse at `warehouse_dir` (a new temporary warehouse by default) and evaluate the layer's quality gate.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.clean.build import build_clean
from coursemart.clean.tables import derive_clean
from coursemart.mart.build import build_mart, derive_mart
from coursemart.mart.models import STAR
from coursemart.operators.staging import materialize
from coursemart.quality import (
    clean_suites,
    diagnostics,
    mart_suites,
    raw_suites,
    reports,
)
from coursemart.quality.checks import Layers, CheckSuite, evaluate
from coursemart.quality.log import LAYER, ResultsLog
from coursemart.quality.runs import CheckRun, check_layer
from coursemart.sources.exports import (
    LazyTables,
    Tables,
    read_check_history,
    read_raw_tables,
)
from coursemart.sources.warehouse import Warehouse

_RESULT_COLUMNS = (
    "dataset",
    "check_name",
    "status",
    "fail_count",
    "total_count",
    "metric_value",
)


def _derive_staged_clean(raw: Tables, *staged: str) -> Tables:
    """Derive the clean tables, materializing those in `staged` to avoid recomputing them on every pass."""
    clean = derive_clean(raw)
    return LazyTables(
        clean, lambda name: materialize(clean[name]) if name in staged else clean[name]
    )


def _evaluate_suites(layers: Layers, *suites: CheckSuite) -> DataFrame:
    return evaluate(suites, layers).select(*_RESULT_COLUMNS)


def _check_raw(spark: SparkSession, source_dir: str, suite: CheckSuite) -> DataFrame:
    return _evaluate_suites({"raw": read_raw_tables(spark, source_dir)}, suite)


def _check_clean(
    spark: SparkSession,
    source_dir: str,
    *suites: CheckSuite,
    staged: tuple[str, ...] = (),
) -> DataFrame:
    raw = read_raw_tables(spark, source_dir)
    return _evaluate_suites(
        {"raw": raw, "clean": _derive_staged_clean(raw, *staged)}, *suites
    )


def _check_dimensions(
    spark: SparkSession, source_dir: str, *suites: CheckSuite, facts: tuple[str, ...]
) -> DataFrame:
    raw = read_raw_tables(spark, source_dir)
    mart = derive_mart(
        spark,
        raw,
        [*facts, *(suite.dataset for suite in suites)],
        by_day=False,
        keyed=False,
    )
    return _evaluate_suites({"clean": derive_clean(raw), "mart": mart}, *suites)


def _check_fact(
    spark: SparkSession, source_dir: str, suite: CheckSuite, source: str
) -> DataFrame:
    clean = _derive_staged_clean(read_raw_tables(spark, source_dir), source)
    mart = build_mart(Warehouse.open(spark, None), clean, [suite.dataset], stored=True)
    return _evaluate_suites({"clean": clean, "mart": mart}, suite)


def _run_layer_checks(
    warehouse: Warehouse, source_dir: str, layer: str, layers: Layers
) -> CheckRun:
    return check_layer(
        ResultsLog(warehouse, read_check_history(warehouse.spark, source_dir)),
        layer,
        layers,
    )


def _results_with_gate_status(run: CheckRun) -> DataFrame:
    return run.results.select(*_RESULT_COLUMNS, F.lit(run.gate_open).alias("gate_open"))


def dq_raw_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run and log all raw layer checks, comparing volumes with the previous run, and evaluate the quality gate."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    return _results_with_gate_status(
        _run_layer_checks(
            warehouse, source_dir, "raw", {"raw": read_raw_tables(spark, source_dir)}
        )
    )


def dq_clean_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean layer, run and log its checks and reconciliation with raw, and evaluate the quality gate."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    raw = read_raw_tables(spark, source_dir)
    return _results_with_gate_status(
        _run_layer_checks(
            warehouse,
            source_dir,
            "clean",
            {"raw": raw, "clean": build_clean(warehouse, raw)},
        )
    )


def dq_mart_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema, run and log its checks, store findings worst first, and evaluate the quality gate."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    raw = read_raw_tables(spark, source_dir)
    clean = _derive_staged_clean(raw, "student_vle")
    build_mart(warehouse, clean, stored=True)
    run = _run_layer_checks(
        warehouse,
        source_dir,
        "mart",
        {"raw": raw, "clean": clean, "mart": warehouse.tables("mart")},
    )
    warehouse.replace(
        LAYER,
        "mart_findings",
        reports.findings(run.results),
        "What the last check of the mart found.",
    )
    return _results_with_gate_status(run)


def dq_raw_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check raw courses for uniqueness, completeness and a valid length."""
    return _check_raw(spark, source_dir, raw_suites.COURSES)


def dq_raw_assessments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check raw assessments for unique IDs and valid course references, types, weights and due days."""
    return _check_raw(spark, source_dir, raw_suites.ASSESSMENTS)


def dq_raw_vle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check raw learning resources for unique IDs and valid course references, types and week ranges."""
    return _check_raw(spark, source_dir, raw_suites.VLE)


def dq_raw_student_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check raw enrollments for uniqueness and valid course references, categories and numeric ranges."""
    return _check_raw(spark, source_dir, raw_suites.STUDENT_INFO)


def dq_raw_student_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each raw registration maps to one enrollment and dates are parseable, ordered and mostly present."""
    return _check_raw(spark, source_dir, raw_suites.STUDENT_REGISTRATION)


def dq_raw_student_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check raw submissions for uniqueness, valid student and assessment references, and in-range scores."""
    return _check_raw(spark, source_dir, raw_suites.STUDENT_ASSESSMENT)


def dq_raw_student_vle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that raw sessions can be aggregated by a valid student, resource and day, and record total clicks."""
    return _check_raw(spark, source_dir, raw_suites.STUDENT_VLE)


def dq_raw_cross_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that every raw enrollment has a registration with a consistent withdrawal status."""
    return _check_raw(spark, source_dir, raw_suites.CROSS_TABLE)


def dq_clean_courses_and_vle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that casting preserved course and resource keys and numeric values, and that flags match the data."""
    return _check_clean(spark, source_dir, clean_suites.COURSES, clean_suites.VLE)


def dq_clean_assessments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that casting preserved assessment IDs and weights, and that every missing due day is flagged."""
    return _check_clean(spark, source_dir, clean_suites.ASSESSMENTS)


def dq_clean_student_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check clean enrollments for uniqueness, valid results and numeric ranges, and a consistent IMD band flag."""
    return _check_clean(
        spark, source_dir, clean_suites.STUDENT_INFO, staged=("student_info",)
    )


def dq_clean_student_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check for one clean registration per enrollment, with plausible dates and a consistent completion flag."""
    return _check_clean(spark, source_dir, clean_suites.STUDENT_REGISTRATION)


def dq_clean_student_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check clean submissions for uniqueness, in-range scores and a matching enrollment."""
    return _check_clean(spark, source_dir, clean_suites.STUDENT_ASSESSMENT)


def dq_clean_student_vle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check clean activity for one row per student, resource and day, with valid clicks and foreign keys."""
    return _check_clean(
        spark, source_dir, clean_suites.STUDENT_VLE, staged=("student_vle",)
    )


def dq_clean_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile clean row counts and clicks with raw, and check that results and registrations are consistent."""
    return _check_clean(spark, source_dir, *clean_suites.RECONCILIATION)


def dq_mart_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the enrollment dimension's keys and categories, and count enrollments with no activity."""
    return _check_dimensions(
        spark, source_dir, mart_suites.DIM_STUDENT_ENROLLMENT, facts=("fact_activity",)
    )


def dq_mart_assessment_and_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the assessment and resource dimensions' keys and types, and count unreferenced rows."""
    suites = (mart_suites.DIM_ASSESSMENT, mart_suites.DIM_SITE)
    return _check_dimensions(
        spark, source_dir, *suites, facts=("fact_activity", "fact_assessment")
    )


def dq_mart_fact_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the submission fact's grain, foreign keys and course consistency, and reconcile its scores."""
    return _check_fact(
        spark, source_dir, mart_suites.FACT_ASSESSMENT, "student_assessment"
    )


def dq_mart_fact_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the activity fact's grain, foreign keys and course consistency, and reconcile its clicks."""
    return _check_fact(spark, source_dir, mart_suites.FACT_ACTIVITY, "student_vle")


def dq_mart_cross_layer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile star schema row counts and clicks with raw, and check that the warehouse has a course dimension."""
    raw = read_raw_tables(spark, source_dir)
    mart = ChainMap(
        derive_mart(spark, raw, STAR),
        Warehouse.open(spark, warehouse_dir).tables("mart"),
    )
    return _evaluate_suites({"raw": raw, "mart": mart}, mart_suites.CROSS_LAYER)


def dq_null_conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile null counts in optional clean columns with missing-value sentinel counts in raw."""
    raw = read_raw_tables(spark, source_dir)
    return diagnostics.reconcile_null_counts(raw, derive_clean(raw))


def dq_check_probe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verify that the positive-integer rule detects a zero, a sentinel and a word injected into the real data."""
    return diagnostics.probe_positive_rule(read_raw_tables(spark, source_dir))


def dq_failing_activity_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy sessions that fail validation to a quarantine table for the data owner to correct."""
    invalid_df = diagnostics.find_invalid_sessions(read_raw_tables(spark, source_dir))
    comment = (
        "Raw sessions that break a rule, with their file and a flag for each rule."
    )
    return Warehouse.open(spark, warehouse_dir).replace(
        "quarantine", "student_vle", invalid_df, comment
    )
