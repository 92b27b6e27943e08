"""Data quality check types and suite evaluation.

Checks are declarative: each registers the aggregates it needs, and all aggregates over one table are then
computed in a single scan. Only uniqueness and referential integrity checks add an extra pass, which reads just
the key columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coursemart.functions.text import any_null, is_invalid_category, quoted
from coursemart.operators.counting import all_distinct_integers
from coursemart.operators.figures import Figures
from coursemart.operators.relations import find_orphan_keys, find_duplicate_keys
from coursemart.operators.spreading import repartition_by_key
from coursemart.operators.staging import materialize
from coursemart.quality.scoring import FAIL, FAIL_RATE, INFO, check_status
from coursemart.sources.exports import LazyTables, Tables

Layers = Mapping[str, Tables]


@dataclass(frozen=True)
class CheckContext:
    """Inputs to a check: the `rows` under test and their `total`, their layer's `tables`, and all `layers`."""

    rows: DataFrame
    total: str
    tables: Tables
    layers: Layers
    figures: Figures
    summaries: dict[str, Tables]

    def summary(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a summary DataFrame shared across a run's checks and suites, materializing it on first use."""
        return self.summaries.setdefault(
            name, LazyTables([name], lambda _: materialize(build()))
        )[name]

    def figure(self, aggregate: str = "count(*)", of: DataFrame | None = None) -> str:
        """Register an aggregate over `of` (default: `rows`) and return a SQL reference for a `CheckMeasurement`."""
        return self.figures.of(self.rows if of is None else of, aggregate)

    def rows_behind(self, key_counts_df: DataFrame) -> str:
        """Register an aggregate that sums per-key row counts and return its SQL reference."""
        return self.figure("coalesce(sum(row_count), 0)", of=key_counts_df)


@dataclass(frozen=True)
class CheckMeasurement:
    """The outcome of a check, as SQL expressions over its registered aggregates.

    By default, the total is the number of rows under test and the status is derived from severity and threshold.
    """

    fail_count: str = "0"
    metric_value: str = "NULL"
    total_count: str | None = None
    status: str = "NULL"


@dataclass(frozen=True)
class Check:
    """A single data quality expectation. `threshold` is a fraction of rows, so it scales with table size.

    Row-level checks have a SQL `condition` that is true for invalid rows.
    """

    name: str
    check_type: str
    read: Callable[[CheckContext], CheckMeasurement]
    details: str
    severity: str = FAIL
    threshold: float = 0.0
    condition: str | None = None


@dataclass(frozen=True)
class CheckSuite:
    """The checks for one dataset.

    Checks run on the result of `subject` if set, otherwise on the layer's `dataset` table. `total` is the SQL
    aggregate that counts the rows under test.
    """

    layer: str
    dataset: str
    checks: tuple[Check, ...]
    subject: Callable[[Tables], DataFrame] | None = None
    total: str = "count(*)"
    tolerant: bool = False
    owner: str = "data-engineering"

    def rows(self, layers: Layers) -> DataFrame:
        return (
            self.subject(layers[self.layer])
            if self.subject
            else layers[self.layer][self.dataset]
        )


def evaluate(
    suites: Iterable[CheckSuite],
    layers: Layers,
    summaries: dict[str, Tables] | None = None,
) -> DataFrame:
    """Return one scored row per check, in the results log schema without the run ID and timestamp.

    Evaluations of the same `layers` can share the `summaries` cache.
    """
    aggregates = Figures()
    result_rows = []
    summaries = {} if summaries is None else summaries
    for suite in suites:
        df = suite.rows(layers)
        scope = CheckContext(
            df,
            aggregates.of(df, suite.total),
            layers[suite.layer],
            layers,
            aggregates,
            summaries,
        )
        result_rows += [
            _build_result_row(suite, check, scope) for check in suite.checks
        ]
    return aggregates.table(result_rows).selectExpr(
        "layer",
        "dataset",
        "check_name",
        "check_type",
        f"coalesce(own_status, if(tolerant, {check_status(True)}, {check_status(False)})) AS status",
        "severity",
        "fail_count",
        "total_count",
        f"if(tolerant AND total_count = 0, 0, {FAIL_RATE}) AS fail_pct",
        "threshold_pct",
        "metric_value",
        "owner",
        "details",
    )


def _build_result_row(
    suite: CheckSuite, check: Check, scope: CheckContext
) -> dict[str, str]:
    measurement = check.read(scope)
    return {
        "layer": quoted(suite.layer),
        "dataset": quoted(suite.dataset),
        "check_name": quoted(check.name),
        "check_type": quoted(check.check_type),
        "own_status": f"string({measurement.status})",
        "tolerant": str(suite.tolerant),
        "severity": quoted(check.severity),
        "fail_count": f"bigint({measurement.fail_count})",
        "total_count": f"bigint({measurement.total_count or scope.total})",
        "threshold_pct": f"double({check.threshold})",
        "metric_value": f"double({measurement.metric_value})",
        "owner": quoted(suite.owner),
        "details": quoted(check.details),
    }


def forbid(
    name: str, check_type: str, condition: str, details: str, **scoring
) -> Check:
    """Build a check that counts rows matching a SQL condition as failures."""

    def build_measurement(scope: CheckContext) -> CheckMeasurement:
        return CheckMeasurement(scope.figure(f"count_if({condition})"))

    return Check(
        name, check_type, build_measurement, details, condition=condition, **scoring
    )


def not_null(name: str, columns: Sequence[str], **scoring) -> Check:
    """Build a check that counts rows with a null in any of `columns`."""
    return forbid(
        name,
        "NOT_NULL",
        any_null(columns),
        f"Every row needs {', '.join(columns)}.",
        **scoring,
    )


def required(column: str, **scoring) -> Check:
    """Build a single-column `not_null` check named after the column."""
    return not_null(f"not_null_{column}", [column], **scoring)


def accepted(
    column: str, name: str | None = None, also: Sequence[str] = (), **scoring
) -> Check:
    """Build a check that counts rows outside the column's accepted values. Nulls are left to `not_null`."""
    details = f"An unlisted {column} shows up as a category of its own in every report."
    return forbid(
        name or f"domain_{column}",
        "DOMAIN",
        is_invalid_category(column, *also),
        details,
        **scoring,
    )


def flag_matches(flag: str, condition: str) -> Check:
    """Build a check that counts rows where the `flag` column does not match `condition`."""
    details = f"{flag} must be true exactly where {condition}; otherwise typing has lost a value."
    return forbid(f"flag_{flag}", "CONSISTENCY", f"{flag} != ({condition})", details)


def unique(
    name: str,
    key_columns: Sequence[str],
    count_rows: Callable[[CheckContext], int] | None = None,
) -> Check:
    """Build a check that counts duplicate keys. Nulls are treated as equal.

    For large tables such as activity, pass `count_rows` so the keys are repartitioned across enough tasks.
    """

    def build_measurement(scope: CheckContext) -> CheckMeasurement:
        df = (
            repartition_by_key(scope.rows, key_columns, count_rows(scope))
            if count_rows
            else scope.rows
        )
        return CheckMeasurement(scope.figure(of=find_duplicate_keys(df, key_columns)))

    return Check(
        name,
        "UNIQUE",
        build_measurement,
        f"A repeated ({', '.join(key_columns)}) multiplies the rows that are joined to it.",
    )


def unique_surrogate_key(name: str, column: str, count_null: bool = True) -> Check:
    """Build a uniqueness check for a surrogate key. A bitset pre-check avoids the shuffle when the key is valid."""

    def build_measurement(scope: CheckContext) -> CheckMeasurement:
        df = scope.rows if count_null else scope.rows.dropna(subset=[column])
        if all_distinct_integers(df, column):
            return CheckMeasurement()
        return CheckMeasurement(scope.figure(of=find_duplicate_keys(df, [column])))

    return Check(
        name, "UNIQUE", build_measurement, f"Each {column} must stand for one row."
    )


def has_parent(name: str, key_columns: Sequence[str], parent_table: str) -> Check:
    """Build a check that counts rows with no matching key in the layer's `parent_table`. Nulls never match."""

    def build_measurement(scope: CheckContext) -> CheckMeasurement:
        return CheckMeasurement(
            scope.rows_behind(
                find_orphan_keys(scope.rows, key_columns, scope.tables[parent_table])
            )
        )

    return Check(
        name,
        "REFERENTIAL",
        build_measurement,
        f"Every ({', '.join(key_columns)}) must occur in {parent_table}.",
    )


def measure(
    name: str, aggregate: str, details: str, check_type: str = "MEASURE"
) -> Check:
    """Build a check that records a SQL aggregate as a metric. It cannot fail and is excluded from pass rates."""
    return Check(
        name,
        check_type,
        lambda scope: CheckMeasurement(metric_value=scope.figure(aggregate)),
        details,
        INFO,
    )
