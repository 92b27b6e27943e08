"""Build the star schema, or derive only the tables that a single query needs."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.clean.tables import derive_clean, cast_raw_columns
from coursemart.functions.text import any_null, quoted
from coursemart.mart.models import FACTS, MODELS, STAR
from coursemart.operators.figures import Figures
from coursemart.operators.keys import with_dense_key
from coursemart.operators.staging import materialize
from coursemart.schemas import COURSE_COLUMNS, ENROLLMENT_COLUMNS, ENROLLMENT_KEY
from coursemart.session import run_concurrently
from coursemart.sources.exports import LazyTables, Tables
from coursemart.sources.warehouse import Warehouse


def _required_dimensions(names: Iterable[str]) -> list[str]:
    """Return the dimensions in `names`, plus those referenced by the facts in `names`."""
    return sorted(
        {dimension for name in names for dimension in MODELS[name].dimensions or [name]}
    )


def _include_dependent_facts(
    names: Collection[str], stored: Collection[str]
) -> set[str]:
    """Add the stored facts that would otherwise hold stale foreign keys to a rebuilt dimension."""
    rebuilt_dimensions = set(_required_dimensions(names))
    stale_facts = {
        fact
        for fact in FACTS
        if fact in stored and rebuilt_dimensions.intersection(MODELS[fact].dimensions)
    }
    return (
        set(names)
        if stale_facts.issubset(names)
        else _include_dependent_facts(stale_facts.union(names), stored)
    )


def _derive_keyed_table(name: str, tables: Tables, row_count: int = 0) -> DataFrame:
    model = MODELS[name]
    return model.conform(
        with_dense_key(
            model.rows(tables), model.key, model.attributes, row_count=row_count
        )
    )


def build_mart(
    warehouse: Warehouse,
    clean: Tables,
    names: Collection[str] = (),
    label: str | None = None,
    *,
    stored: bool = False,
) -> Tables:
    """Overwrite and return the named mart tables, by default the star schema and any other stored model.

    Rebuilding a fact also rebuilds its dimensions, and rebuilding a dimension also rebuilds the stored facts that
    reference it. All are published in one release, so readers never see stale facts with renumbered dimensions.

    If the clean activity table is `stored`, and so cheap to count, its row count sets the fact's sort parallelism.
    """
    with warehouse.release("mart", label) as release:
        names = _include_dependent_facts(
            names or {*STAR, *(MODELS.keys() & release.tables)}, release.tables
        )
        names = [
            *_required_dimensions(names),
            *(fact for fact in FACTS if fact in names),
        ]

        def write_table(name: str) -> DataFrame:
            row_count = (
                clean["student_vle"].count()
                if stored and name == "fact_activity"
                else 0
            )
            return release.replace(
                name,
                _derive_keyed_table(name, ChainMap(mart_tables, clean), row_count),
                MODELS[name].comment,
            )

        # Tables are written concurrently; a fact blocks on a dimension only when it needs to join it.
        mart_tables = LazyTables(names, write_table)
        return run_concurrently(warehouse.spark, lambda name: mart_tables[name], names)


def derive_mart(
    spark: SparkSession,
    raw: Tables,
    names: Collection[str],
    *,
    by_day: bool = True,
    keyed: bool = True,
) -> Tables:
    """Derive the named mart tables directly from the raw tables, without publishing them.

    Dimensions get the same keys as in a full build. Facts stay lazy and omit their own surrogate key, which no query
    needs and which would require sorting the largest table. A fact's site or assessment dimension is also returned,
    but the large enrollment dimension is not: unless it is in `names` too, the fact's enrollment keys are provisional
    and only distinguish enrollments. Two more shuffles can be avoided if the query allows:

    - With `by_day=False`, fact_activity has one row per session instead of per day. Click sums, distinct counts,
      minimums and maximums are unaffected.
    - With `keyed=False`, facts carry student and course columns instead of an enrollment key. A query that uses
      `enrollment_join_keys` can then aggregate first, and join the enrollment dimension to the much smaller result.
    """
    clean = derive_clean(raw)
    facts = [fact for fact in FACTS if fact in names]
    output_dimensions = [
        name
        for name in _required_dimensions(names)
        if name in names or name != "dim_student_enrollment"
    ]

    def build_dimension(name: str) -> DataFrame:
        return materialize(
            _derive_keyed_table(name, clean)
            if name in output_dimensions
            else _provisional_enrollment_keys(clean)
        )

    dimensions = run_concurrently(
        spark,
        build_dimension,
        _required_dimensions(names) if keyed else output_dimensions,
    )
    sessions = (
        {"student_vle": cast_raw_columns(raw["student_vle"])}
        if "fact_activity" in facts and not by_day
        else {}
    )
    tables = ChainMap(dimensions, sessions, clean)
    return {name: dimensions[name] for name in output_dimensions} | {
        fact: MODELS[fact].rows(tables, keyed) for fact in facts
    }


def _provisional_enrollment_keys(clean: Tables) -> DataFrame:
    """Assign enrollment keys without a shuffle. Keys are clustered by course, which benefits distinct counts."""
    enrollments = (
        MODELS["dim_student_enrollment"]
        .rows(clean)
        .select(*ENROLLMENT_COLUMNS)
        .sortWithinPartitions(*COURSE_COLUMNS)
    )
    return enrollments.withColumn(ENROLLMENT_KEY, F.monotonically_increasing_id())


def table_totals(mart: Tables) -> DataFrame:
    """Return each table's row count and maximum key, plus the orphan row count and measure total for facts."""
    metrics = Figures()

    def build_total_exprs(name: str) -> dict[str, str]:
        model, df = MODELS[name], mart[name]
        unmatched_count = measure_total = "NULL"
        if model.measure:
            unmatched_count = metrics.of(
                df,
                f"count_if({any_null(MODELS[parent].key for parent in model.dimensions)})",
            )
            measure_total = metrics.of(df, f"coalesce(sum(double({model.measure})), 0)")
        return {
            "table_name": quoted(name),
            "row_count": metrics.of(df),
            "max_key": metrics.of(df, f"max({model.key})"),
            "unmatched_rows": f"bigint({unmatched_count})",
            "measure_total": f"double({measure_total})",
        }

    return metrics.table([build_total_exprs(name) for name in mart])
