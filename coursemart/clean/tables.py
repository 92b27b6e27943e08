"""Clean table definitions and the transformations that derive them from the raw string columns.

Cleaning never drops a row or fails on a bad value: unparseable numbers become null and suspect values are
flagged, so that the quality checks can count them and the data owner can fix them at the source.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.functions.numbers import try_cast_total, exact_sum
from coursemart.functions.text import (
    as_bigint,
    as_decimal,
    as_int,
    is_marked_missing,
    is_invalid_category,
)
from coursemart.operators.relations import hint_small_table
from coursemart.operators.spreading import repartition_by_key
from coursemart.schemas import (
    DEMOGRAPHIC_COLUMNS,
    BIGINT,
    COURSE_COLUMNS,
    DAILY_KEY,
    DATA_DICTIONARY,
    DOUBLE,
    ENROLLMENT_COLUMNS,
    INT,
    SUBMISSION_COLUMNS,
    Table,
)
from coursemart.sources.exports import LazyTables, Tables

WEIGHT_SUM_TOLERANCE = 0.01

_NUMERIC_PARSERS = {INT: as_int, BIGINT: as_bigint, DOUBLE: as_decimal}


def numeric_cast_exprs(columns: Collection[str]) -> dict[str, str]:
    """Return a SQL cast expression for each of `columns` that the data dictionary declares numeric."""
    return {
        name: _NUMERIC_PARSERS[data_type](name)
        for name, (data_type, _) in DATA_DICTIONARY.items()
        if data_type in _NUMERIC_PARSERS and name in columns
    }


def cast_raw_columns(raw: DataFrame, **derived_exprs: str) -> DataFrame:
    """Cast the columns that the data dictionary declares numeric, and add or replace the derived columns.

    `derived_exprs` are SQL expressions evaluated against the raw strings, before casting.
    """
    return raw.withColumns(
        {
            name: F.expr(expr)
            for name, expr in {
                **numeric_cast_exprs(raw.columns),
                **derived_exprs,
            }.items()
        }
    )


def courses(raw: Tables) -> DataFrame:
    """Split each presentation code, such as 2024J, into year and season."""
    return cast_raw_columns(
        raw["courses"],
        presentation_year=as_int("left(code_presentation, 4)"),
        presentation_season="substring(code_presentation, 5, 1)",
    )


def assessments(raw: Tables) -> DataFrame:
    """Flag due dates marked as missing, and assessment types whose weights in a course don't sum to 100."""
    typed_df = cast_raw_columns(
        raw["assessments"],
        due_day_offset=as_int("date"),
        has_missing_due_date=is_marked_missing("date"),
    )
    group_keys = [*COURSE_COLUMNS, "assessment_type"]
    # Round so that floating-point summation order can't change the result at the tolerance boundary.
    weight_gaps_df = typed_df.groupBy(*group_keys).agg(
        F.expr("abs(round(sum(weight) - 100, 9)) AS gap")
    )
    return typed_df.join(weight_gaps_df, group_keys, "left").withColumn(
        "has_invalid_weight_sum", F.expr(f"(gap > {WEIGHT_SUM_TOLERANCE}) IS TRUE")
    )


def vle(raw: Tables) -> DataFrame:
    """Flag the learning resources whose first or last week is marked as missing."""
    is_week_missing = (
        f"{is_marked_missing('week_from')} OR {is_marked_missing('week_to')}"
    )
    return cast_raw_columns(raw["vle"], has_missing_week_boundaries=is_week_missing)


def student_info(raw: Tables) -> DataFrame:
    """Standardise categorical columns, and set the result to 'Withdrawn' for students who unregistered.

    The opposite mismatch, a withdrawn student who never unregistered, is flagged but left unchanged.
    """
    unregistrations_df = raw["student_registration"].select(
        *ENROLLMENT_COLUMNS, "date_unregistration"
    )
    is_still_registered = is_marked_missing("date_unregistration")
    is_imd_band_missing = is_marked_missing("imd_band")
    has_unregistered = (
        f"(date_unregistration IS NOT NULL AND NOT {is_still_registered})"
    )
    # `initcap` is slow, and nearly every result already matches an accepted value.
    normalised_result = f"if({is_invalid_category('final_result')}, initcap(final_result), final_result)"
    return cast_raw_columns(
        raw["student_info"].join(unregistrations_df, list(ENROLLMENT_COLUMNS), "left"),
        gender="upper(gender)",
        disability="upper(disability)",
        imd_band=f"CASE WHEN imd_band = '10-20' THEN '10-20%' WHEN NOT {is_imd_band_missing} THEN imd_band END",
        final_result=f"if({has_unregistered}, 'Withdrawn', {normalised_result})",
        has_missing_imd_band=is_imd_band_missing,
        had_withdrawal_corrected=f"final_result IS NOT NULL AND if(final_result = 'Withdrawn', {is_still_registered}, {has_unregistered})",
    )


def student_registration(raw: Tables) -> DataFrame:
    """Derive the duration of each enrollment and whether the student completed the course."""
    typed_df = cast_raw_columns(
        raw["student_registration"],
        completed_course=is_marked_missing("date_unregistration"),
    )
    return typed_df.withColumn(
        "enrollment_duration_days",
        F.try_subtract("date_unregistration", "date_registration"),
    )


def student_assessment(raw: Tables, clean_assessments: DataFrame) -> DataFrame:
    """Flag submissions made after the assessment's due date."""
    due_days_df = hint_small_table(
        clean_assessments.select("id_assessment", "due_day_offset")
    )
    submissions_df = cast_raw_columns(
        raw["student_assessment"], is_submitted="true"
    ).join(due_days_df, "id_assessment", "left")
    return submissions_df.withColumn(
        "is_late_submission", F.expr("(date_submitted > due_day_offset) IS TRUE")
    )


def student_vle(raw: Tables) -> DataFrame:
    """Aggregate session clicks by student, course, resource and day.

    Key columns are cast first, so that days '07' and '7' group together. A total that overflows 64 bits becomes null.
    """
    sessions_df = repartition_by_key(cast_raw_columns(raw["student_vle"]), DAILY_KEY)
    return sessions_df.groupBy(*DAILY_KEY).agg(
        try_cast_total(exact_sum("sum_click")).alias("sum_click"),
        F.expr("count(*) > 1 AS had_multiple_records"),
    )


@dataclass(frozen=True)
class CleanTable(Table):
    """A clean table definition, including the flag column that a build reports on.

    `source` is called with the raw tables, followed by each upstream clean table listed in `after`.
    """

    source: Callable[..., DataFrame]
    headline_flag: str | None = None
    after: tuple[str, ...] = ()

    def rows(self, raw: Tables, clean: Tables) -> DataFrame:
        return self.conform(self.source(raw, *(clean[name] for name in self.after)))


CLEAN_TABLES = {
    table.name: table
    for table in (
        CleanTable(
            "courses",
            "One row per presentation of a module.",
            (
                *COURSE_COLUMNS,
                "module_presentation_length",
                "presentation_year",
                "presentation_season",
            ),
            courses,
        ),
        CleanTable(
            "assessments",
            "One row per assessment of a course.",
            (
                "id_assessment",
                *COURSE_COLUMNS,
                "assessment_type",
                "due_day_offset",
                "weight",
                "has_missing_due_date",
                "has_invalid_weight_sum",
            ),
            assessments,
            "has_missing_due_date",
        ),
        CleanTable(
            "vle",
            "One row per resource on the learning platform.",
            (
                "id_site",
                *COURSE_COLUMNS,
                "activity_type",
                "week_from",
                "week_to",
                "has_missing_week_boundaries",
            ),
            vle,
            "has_missing_week_boundaries",
        ),
        CleanTable(
            "student_info",
            "One row per enrollment, with the student's background and result.",
            (
                *ENROLLMENT_COLUMNS,
                *DEMOGRAPHIC_COLUMNS,
                "final_result",
                "has_missing_imd_band",
                "had_withdrawal_corrected",
            ),
            student_info,
            "has_missing_imd_band",
        ),
        CleanTable(
            "student_registration",
            "One row per enrollment, with the days of joining and leaving.",
            (
                *ENROLLMENT_COLUMNS,
                "date_registration",
                "date_unregistration",
                "enrollment_duration_days",
                "completed_course",
            ),
            student_registration,
            "completed_course",
        ),
        CleanTable(
            "student_assessment",
            "One row per piece of work handed in.",
            (
                *SUBMISSION_COLUMNS,
                "date_submitted",
                "is_banked",
                "score",
                "is_submitted",
                "is_late_submission",
            ),
            student_assessment,
            after=("assessments",),
        ),
        CleanTable(
            "student_vle",
            "One row per student, course, resource and day with activity.",
            (*DAILY_KEY, "sum_click", "had_multiple_records"),
            student_vle,
            "had_multiple_records",
        ),
    )
}


def derive_clean(raw: Tables) -> Tables:
    """Return the seven clean tables as lazy queries on `raw`. Nothing is written, and only sessions are counted."""
    clean = LazyTables(CLEAN_TABLES, lambda name: CLEAN_TABLES[name].rows(raw, clean))
    return clean
