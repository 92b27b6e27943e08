"""Data quality diagnostics: find invalid rows, reconcile null counts and verify that rules detect bad values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.functions.text import (
    any_of,
    as_bigint,
    as_int,
    is_marked_missing,
    is_not_positive,
    quoted,
)
from coursemart.operators.figures import Figures
from coursemart.operators.relations import (
    may_be_orphan,
    union_all,
    with_orphan_flag,
    with_rare_orphan_flag,
)
from coursemart.operators.staging import materialize
from coursemart.quality.raw_suites import SESSION_RULES
from coursemart.schemas import ENROLLMENT_COLUMNS, SOURCE_COLUMNS
from coursemart.session import create_small_df
from coursemart.sources.exports import Tables

# Columns that may contain a missing-value sentinel in the source: (dataset, raw name, clean name).
OPTIONAL_COLUMNS = (
    ("assessments", "date", "due_day_offset"),
    ("vle", "week_from", "week_from"),
    ("vle", "week_to", "week_to"),
    ("student_info", "imd_band", "imd_band"),
    ("student_registration", "date_registration", "date_registration"),
    ("student_registration", "date_unregistration", "date_unregistration"),
    ("student_assessment", "score", "score"),
)

# Columns that must hold a positive integer, and one invalid value per failure mode.
POSITIVE_COLUMNS = (
    ("courses", "module_presentation_length", as_int),
    ("student_info", "studied_credits", as_int),
    ("student_vle", "sum_click", as_bigint),
)
KNOWN_BAD_VALUES = ("0", "?", "abc")


def find_invalid_sessions(raw: Tables) -> DataFrame:
    """Return the raw sessions that fail validation, with their source file and one flag per rule.

    Sessions known to be valid are filtered out at scan time, so the joins never shuffle them.
    """
    sessions_df = raw["student_vle"].selectExpr(
        *SOURCE_COLUMNS["student_vle"], "_source_file AS source_file"
    )
    candidates_df = sessions_df.filter(
        F.expr(any_of(SESSION_RULES.values()))
        | may_be_orphan(sessions_df, ["id_site"], raw["vle"])
        | may_be_orphan(sessions_df, ENROLLMENT_COLUMNS, raw["student_info"])
    )
    flagged_df = materialize(candidates_df).selectExpr(
        "*", *[f"{rule} AS {flag}" for flag, rule in SESSION_RULES.items()]
    )
    flagged_df = with_orphan_flag(flagged_df, ["id_site"], raw["vle"], "unknown_site")
    flagged_df = with_rare_orphan_flag(
        flagged_df, ENROLLMENT_COLUMNS, raw["student_info"], "unknown_enrollment"
    )
    return flagged_df.filter(
        any_of([*SESSION_RULES, "unknown_site", "unknown_enrollment"])
    )


def reconcile_null_counts(raw: Tables, clean: Tables) -> DataFrame:
    """Check that each optional column's null count in clean equals its missing-value sentinel count in raw."""
    aggregates = Figures()
    counts_df = aggregates.table(
        [
            {
                "dataset": quoted(dataset),
                "column_name": quoted(raw_name),
                "raw_sentinels": aggregates.of(
                    raw[dataset], f"count_if({is_marked_missing(raw_name)})"
                ),
                "clean_nulls": aggregates.of(
                    clean[dataset], f"count_if({clean_name} IS NULL)"
                ),
            }
            for dataset, raw_name, clean_name in OPTIONAL_COLUMNS
        ]
    )
    return counts_df.selectExpr(
        "*",
        "clean_nulls - raw_sentinels AS difference",
        "if(clean_nulls = raw_sentinels, 'PASS', 'FAIL') AS status",
    )


def probe_positive_rule(raw: Tables) -> DataFrame:
    """Apply the positive-integer rule to each column it covers, with and without injected bad values.

    A rule that reports no failures may be broken. A working rule reports exactly one extra failure per injected value.
    """

    def probe_column(dataset: str, column: str, rule: str) -> DataFrame:
        source_df = raw[dataset].select(column, F.lit(False).alias("planted"))
        injected_df = create_small_df(
            source_df.sparkSession,
            [(value, True) for value in KNOWN_BAD_VALUES],
            source_df.schema,
        )
        return source_df.unionByName(injected_df).selectExpr(
            f"{quoted(dataset)} AS dataset",
            f"{quoted(column)} AS column_name",
            f"count_if({rule} AND NOT planted) AS base_fail_count",
            f"count_if({rule}) AS fail_count",
            "count(*) AS total_count",
        )

    results_df = union_all(
        probe_column(table, column, is_not_positive(cast(column)))
        for table, column, cast in POSITIVE_COLUMNS
    )
    return results_df.selectExpr(
        "*",
        "if(fail_count = 0, 'PASS (check is broken)', 'FAIL (check works)') AS verdict",
    )
