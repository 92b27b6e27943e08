"""Quarantine bad rows and their dependent rows so that the rest of a delivery can pass the quality gates.

Parent tables are classified first, and keys are compared as raw strings. Each row gets the first class that applies:

- invalid: a field is null, a number cannot be parsed, or the row violates a row-level raw check with FAIL severity.
- orphaned: one of its parent rows is missing or was not kept.
- superseded: a row with the same key was ingested later; ties go to the greater field values. Sessions are exempt.
- kept: none of the above.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemart.clean.tables import numeric_cast_exprs
from coursemart.functions.text import any_null, any_of, is_marked_missing, quoted
from coursemart.operators.figures import Figures
from coursemart.operators.relations import (
    may_be_orphan,
    with_orphan_flag,
    with_rare_orphan_flag,
)
from coursemart.operators.staging import materialize
from coursemart.plans.refresh import refresh_stages
from coursemart.quality import raw_suites
from coursemart.quality.diagnostics import OPTIONAL_COLUMNS
from coursemart.quality.log import ResultsLog
from coursemart.quality.scoring import FAIL
from coursemart.schemas import (
    COURSE_COLUMNS,
    DATASETS,
    ENROLLMENT_COLUMNS,
    SOURCE_COLUMNS,
    SOURCE_KEYS,
)
from coursemart.session import run_concurrently
from coursemart.sources.exports import LazyTables, Tables, read_raw_tables
from coursemart.sources.warehouse import Warehouse

LAYER = "quarantine"
ROW_CLASSES = ("invalid", "orphaned", "superseded", "kept")
_SITE_KEY = ("id_site", *COURSE_COLUMNS)


def _is_invalid(dataset: str) -> str:
    optional_columns = {
        column for table, column, _ in OPTIONAL_COLUMNS if table == dataset
    }
    cast_failures = [
        f"{cast_expr} IS NULL"
        + (
            f" AND NOT {is_marked_missing(column)}"
            if column in optional_columns
            else ""
        )
        for column, cast_expr in numeric_cast_exprs(SOURCE_COLUMNS[dataset]).items()
    ]
    checks = [
        check
        for suite in raw_suites.ALL
        if suite.dataset == dataset
        for check in suite.checks
    ]
    rule_violations = [
        check.condition
        for check in checks
        if check.condition and check.severity == FAIL
    ]
    return f"({any_of([any_null(SOURCE_COLUMNS[dataset]), *cast_failures, *rule_violations])} IS TRUE)"


def _flag_missing_parents(
    dataset: str, df: DataFrame, raw: Tables, valid_tables: Tables
) -> DataFrame:
    """Add a `_no_<parent>` orphan flag for each parent that the dataset requires."""
    if dataset in ("assessments", "vle", "student_info"):
        df = with_orphan_flag(df, COURSE_COLUMNS, valid_tables["courses"], "_no_course")
    if dataset == "student_info":
        registrations = raw["student_registration"].filter(
            f"NOT {_is_invalid('student_registration')}"
        )
        df = with_rare_orphan_flag(
            df, ENROLLMENT_COLUMNS, registrations, "_no_registration"
        )
    if dataset == "student_assessment":
        # A submission with no matching assessment gets null course columns, so it also fails the enrollment lookup.
        df = df.join(
            valid_tables["assessments"].select("id_assessment", *COURSE_COLUMNS),
            "id_assessment",
            "left",
        )
    if dataset in ("student_registration", "student_assessment", "student_vle"):
        df = with_rare_orphan_flag(
            df, ENROLLMENT_COLUMNS, valid_tables["student_info"], "_no_enrollment"
        )
    if dataset == "student_vle":
        df = with_orphan_flag(df, _SITE_KEY, valid_tables["vle"], "_no_site")
    return df


def _flag_superseded(
    df: DataFrame, key: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Mark all but the latest kept row per key as superseded. Ranks within each partition first to limit skew."""
    window = Window.partitionBy(*key, "row_class", "_origin").orderBy(
        *map(F.desc, ["_ingested_at", *tiebreakers])
    )
    is_superseded = F.row_number().over(window) > 1
    salted = df.withColumn("_origin", F.spark_partition_id())
    salted = salted.withColumn("_origin", F.when(is_superseded, F.col("_origin")))
    ranked = salted.withColumn("_lost", is_superseded | F.isnotnull("_origin"))
    return ranked.withColumn(
        "row_class", F.expr("if(_lost AND row_class = 'kept', 'superseded', row_class)")
    )


def filter_kept_rows(classified: Tables) -> Tables:
    """Return the raw tables without their quarantined rows."""
    return LazyTables(
        classified,
        lambda dataset: classified[dataset]
        .filter("row_class = 'kept'")
        .drop("row_class"),
    )


def classify_rows(raw: Tables) -> Tables:
    """Add `row_class` to the raw tables. Each table is classified and materialized on first access."""

    def classify(dataset: str, df: DataFrame) -> DataFrame:
        df = _flag_missing_parents(dataset, df, raw, filter_kept_rows(classified))
        is_orphaned = any_of(
            ["false", *(flag for flag in df.columns if flag.startswith("_no_"))]
        )
        row_class = f"if({_is_invalid(dataset)}, 'invalid', if({is_orphaned}, 'orphaned', 'kept'))"
        df = df.withColumn("row_class", F.expr(row_class))
        if dataset != "student_vle":
            df = _flag_superseded(df, SOURCE_KEYS[dataset], SOURCE_COLUMNS[dataset])
        return materialize(df.select(*raw[dataset].columns, "row_class"))

    def classify_sessions() -> DataFrame:
        """Classify sessions. Nearly all are valid, so only invalid or possibly orphaned rows are joined to parents."""
        df = raw["student_vle"]
        valid_tables = filter_kept_rows(classified)
        needs_validation = (
            F.expr(_is_invalid("student_vle"))
            | may_be_orphan(df, _SITE_KEY, valid_tables["vle"])
            | may_be_orphan(df, ENROLLMENT_COLUMNS, valid_tables["student_info"])
        )
        staged = materialize(df.withColumn("_doubtful", needs_validation))
        valid_sessions = staged.filter("NOT _doubtful").select(
            *df.columns, F.lit("kept").alias("row_class")
        )
        return valid_sessions.unionByName(
            classify("student_vle", staged.filter("_doubtful"))
        )

    classified = LazyTables(
        DATASETS,
        lambda dataset: (
            classify_sessions()
            if dataset == "student_vle"
            else classify(dataset, raw[dataset])
        ),
    )
    return classified


def quarantine_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine bad raw rows and their dependent rows, then refresh all layers from the rest with gates enforced.

    Overwrites the `<dataset>_set_aside` tables with the quarantined rows, including their class and lineage. The raw
    tables are unchanged. Returns each dataset's row counts by class and the number of refresh stages that passed.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    classified = classify_rows(read_raw_tables(spark, source_dir))
    with warehouse.release(LAYER) as release:

        def write_quarantine_table(dataset: str) -> None:
            comment = f"The raw rows of {dataset} that the last refresh went without, and why."
            release.replace(
                f"{dataset}_set_aside",
                classified[dataset].filter("row_class != 'kept'"),
                comment,
            )

        run_concurrently(spark, write_quarantine_table, DATASETS)
    stages = refresh_stages(
        ResultsLog(warehouse),
        filter_kept_rows(classified),
        str(uuid.uuid4()),
        enforce_gates=True,
    )
    stages_passed = sum(not stage.failures for stage in stages)
    metrics = Figures()

    def build_report_row(dataset: str, df: DataFrame) -> dict[str, str]:
        class_counts = {
            name: metrics.of(df, f"count_if(row_class = '{name}')")
            for name in ROW_CLASSES
        }
        return {
            "dataset": quoted(dataset),
            "raw_rows": metrics.of(df),
            **class_counts,
            "stages_passed": str(stages_passed),
        }

    return metrics.table(
        [build_report_row(dataset, df) for dataset, df in classified.items()]
    )
