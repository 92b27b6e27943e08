"""The dimension and fact tables of the star schema, and how they are derived from the clean tables.

Orphaned fact rows are kept with a null foreign key, so that totals still reconcile with upstream layers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coursemart.operators.relations import hint_small_table, left_join_salting_nulls
from coursemart.schemas import (
    DEMOGRAPHIC_COLUMNS,
    COURSE_COLUMNS,
    ENROLLMENT_COLUMNS,
    ENROLLMENT_KEY,
    Table,
)
from coursemart.sources.exports import Tables


def _left_join_columns(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], *columns: str
) -> DataFrame:
    return df.join(lookup.select(*on, *columns), list(on), "left")


def enrollment_rows(tables: Tables) -> DataFrame:
    """Join enrollments to their registration and unregistration days."""
    date_columns = ("date_registration", "date_unregistration")
    return _left_join_columns(
        tables["student_info"],
        tables["student_registration"],
        ENROLLMENT_COLUMNS,
        *date_columns,
    )


def activity_rows(tables: Tables) -> DataFrame:
    """Look up the site key for each activity row, matching on both site ID and course."""
    df = _left_join_columns(
        tables["student_vle"],
        hint_small_table(tables["dim_site"]),
        ("id_site", *COURSE_COLUMNS),
        "site_key",
    )
    return df.withColumnsRenamed({"date": "activity_date", "sum_click": "total_clicks"})


def submission_rows(tables: Tables) -> DataFrame:
    """Join submissions to their assessment to get its key and the course columns, which submissions lack."""
    submissions = tables["student_assessment"]
    return _left_join_columns(
        submissions,
        tables["dim_assessment"],
        ["id_assessment"],
        "assessment_key",
        *COURSE_COLUMNS,
    )


def enrollment_join_keys(fact: DataFrame) -> list[str]:
    """Return the join keys to the enrollment dimension: the surrogate key if `fact` has it, else the natural key."""
    return (
        [ENROLLMENT_KEY] if ENROLLMENT_KEY in fact.columns else list(ENROLLMENT_COLUMNS)
    )


@dataclass(frozen=True)
class MartModel(Table):
    """A mart table. Its first column is the surrogate key, a row number ordered by all other columns.

    `source` receives the clean tables and the `dimensions`, keyed by name.
    """

    source: Callable[[Tables], DataFrame]
    dimensions: tuple[str, ...] = ()
    measure: str | None = None

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.columns[1:]

    def rows(self, tables: Tables, keyed: bool = True) -> DataFrame:
        """Return the rows without their surrogate key. If `keyed` is false, facts use the natural enrollment key."""
        df = self.source(tables)
        if not self.dimensions:
            return df.select(*self.attributes)
        facts = df.select(
            *ENROLLMENT_COLUMNS,
            *(column for column in self.attributes if column != ENROLLMENT_KEY),
        )
        if not keyed:
            return facts
        keys = tables["dim_student_enrollment"].select(
            *ENROLLMENT_COLUMNS, ENROLLMENT_KEY
        )
        # There are far fewer enrollments than fact rows, so use a shuffle hash join to avoid sorting the facts.
        return left_join_salting_nulls(
            facts, keys.hint("shuffle_hash"), ENROLLMENT_COLUMNS
        ).select(*self.attributes)


MODELS = {
    model.name: model
    for model in (
        MartModel(
            "dim_course",
            "One row per presentation of a module, with its length.",
            (
                "course_key",
                *COURSE_COLUMNS,
                "module_presentation_length",
                "presentation_year",
                "presentation_season",
            ),
            lambda tables: tables["courses"],
        ),
        MartModel(
            "dim_student_enrollment",
            "One row per student and course, with background, result and registration days.",
            (
                ENROLLMENT_KEY,
                *ENROLLMENT_COLUMNS,
                *DEMOGRAPHIC_COLUMNS,
                "final_result",
                "date_registration",
                "date_unregistration",
            ),
            enrollment_rows,
        ),
        MartModel(
            "dim_assessment",
            "One row per assessment.",
            (
                "assessment_key",
                "id_assessment",
                *COURSE_COLUMNS,
                "assessment_type",
                "due_day_offset",
                "weight",
            ),
            lambda tables: tables["assessments"],
        ),
        MartModel(
            "dim_site",
            "One row per learning resource.",
            (
                "site_key",
                "id_site",
                *COURSE_COLUMNS,
                "activity_type",
                "week_from",
                "week_to",
            ),
            lambda tables: tables["vle"],
        ),
        MartModel(
            "fact_activity",
            "One row per enrollment, resource and day with activity.",
            (
                "fact_activity_key",
                ENROLLMENT_KEY,
                "site_key",
                "activity_date",
                "total_clicks",
            ),
            activity_rows,
            dimensions=("dim_student_enrollment", "dim_site"),
            measure="total_clicks",
        ),
        MartModel(
            "fact_assessment",
            "One row per submission of an enrollment to an assessment.",
            (
                "fact_assessment_key",
                ENROLLMENT_KEY,
                "assessment_key",
                "date_submitted",
                "is_banked",
                "score",
            ),
            submission_rows,
            dimensions=("dim_student_enrollment", "dim_assessment"),
            measure="score",
        ),
    )
}
FACTS = ("fact_activity", "fact_assessment")
DIMENSIONS = ("dim_student_enrollment", "dim_assessment", "dim_site")
# No fact table references dim_course, so it is built only on request.
STAR = (*DIMENSIONS, *FACTS)

NATURAL_KEYS = {
    "dim_student_enrollment": ENROLLMENT_COLUMNS,
    "dim_assessment": ("id_assessment",),
    "dim_site": ("id_site",),
}
