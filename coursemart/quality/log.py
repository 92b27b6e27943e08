"""The results log: a single table of check results for all layers and runs, plus a view of the latest runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.relations import get_latest_rows
from coursemart.operators.staging import materialize
from coursemart.schemas import CHECK_RESULTS
from coursemart.session import create_small_df
from coursemart.sources.warehouse import Release, Warehouse

LAYER = "quality"
LATEST_VIEW = "dq_latest"
RESULT_KEY = ("run_id", "layer", "dataset", "check_name")
_OVERWRITE_KEY = ["run_id", "layer", "dataset"]

# Select up to this many latest runs with a filter. Above that, which requires many ties, fall back to a join.
_MAX_RUNS_IN_FILTER = 100
# Every write adds a small folder. Once this many folders exist, the next write compacts the small ones into one.
MAX_FOLDERS = 200

_LATEST_RUNS_SQL = """
    SELECT layer, run_id, started_at
    FROM (
        SELECT layer, run_id, min(executed_at) AS started_at,
            rank() OVER (PARTITION BY layer ORDER BY max(executed_at) DESC) AS age
        FROM {log}
        GROUP BY layer, run_id
    )
    WHERE age = 1"""

# The timestamp predicate does not affect the result; it prunes older history before the join.
_LATEST_RESULTS_SQL = f"""
    WITH runs AS ({_LATEST_RUNS_SQL})
    SELECT {", ".join(CHECK_RESULTS.columns)}
    FROM {{log}} LEFT SEMI JOIN runs USING (layer, run_id)
    WHERE executed_at >= (SELECT min(started_at) FROM runs)"""


def get_latest_results(log_df: DataFrame) -> DataFrame:
    """Return all results from each layer's latest run by `executed_at`, including tied runs."""
    latest_runs_df = log_df.sparkSession.sql(_LATEST_RUNS_SQL, log=log_df).select(
        "layer", "run_id"
    )
    run_keys = latest_runs_df.limit(_MAX_RUNS_IN_FILTER + 1).collect()
    if len(run_keys) > _MAX_RUNS_IN_FILTER:
        return log_df.join(latest_runs_df, ["layer", "run_id"], "left_semi").select(
            *log_df.columns
        )
    # Unlike a join, a run ID filter is pushed down to the scan, which then skips nearly all of the history.
    predicate = F.lit(False)
    for layer, run_id in run_keys:
        predicate |= (F.col("layer") == layer) & (F.col("run_id") == run_id)
    return log_df.filter(predicate)


def publish_latest_view(
    spark: SparkSession, log_table: str, view: str = LATEST_VIEW
) -> None:
    """Create or replace `view` over the latest results in `log_table`, recomputed on every query.

    The view is temporary unless its name is schema-qualified.
    """
    view_type = "VIEW" if "." in view else "TEMPORARY VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {view} AS {_LATEST_RESULTS_SQL.format(log=log_table)}"
    )


class ResultsLog:
    """A warehouse's check results log. `history_df` holds earlier, read-only results stored externally."""

    def __init__(self, warehouse: Warehouse, history_df: DataFrame | None = None):
        self.warehouse = warehouse
        self._history = history_df

    def rows(self) -> DataFrame:
        """Return all logged results, including any external history."""
        stored_df = self.warehouse.tables(LAYER).get(CHECK_RESULTS.name)
        if stored_df is None:
            stored_df = create_small_df(self.warehouse.spark, [], CHECK_RESULTS.schema)
        return (
            stored_df if self._history is None else stored_df.unionByName(self._history)
        )

    def run(self, layer: str, run_id: str) -> DataFrame:
        """Return the results for the given layer and run."""
        return self.rows().filter(
            (F.col("layer") == layer) & (F.col("run_id") == run_id)
        )

    def record_run(self, layer: str, run_id: str, results_df: DataFrame) -> None:
        """Write a run's results (one row per check): append if the run is new, otherwise `upsert`."""
        if (
            CHECK_RESULTS.name in self.warehouse.tables(LAYER)
            and not self.run(layer, run_id).isEmpty()
        ):
            self.upsert(results_df)
            return
        with self._release() as release:
            release.append(
                CHECK_RESULTS.name,
                CHECK_RESULTS.conform(results_df).coalesce(1),
                CHECK_RESULTS.comment,
            )

    def upsert(self, results_df: DataFrame) -> None:
        """Upsert results, keeping only the latest rows for each check within a run.

        The write is idempotent and leaves other results unchanged. Only folders that contain the same run, layer
        and dataset are rewritten.
        """
        results_df = CHECK_RESULTS.conform(results_df)
        with self._release() as release:
            if CHECK_RESULTS.name in release.tables:
                results_df = results_df.unionByName(
                    _pop_matching_results(release, results_df)
                )
            latest_df = get_latest_rows(
                results_df.distinct(), RESULT_KEY, "executed_at"
            )
            release.append(CHECK_RESULTS.name, latest_df, CHECK_RESULTS.comment)

    @contextmanager
    def _release(self) -> Iterator[Release]:
        """Open a release of the log, compacting small folders if needed and registering the latest-results view."""
        table_name = CHECK_RESULTS.name
        with self.warehouse.release(LAYER) as release:
            if len(release.folders(table_name)) >= MAX_FOLDERS and (
                small_folders := release.small_folders(table_name)
            ):
                release.append(
                    table_name,
                    release.read(table_name, small_folders).hint("rebalance"),
                    CHECK_RESULTS.comment,
                    small_folders,
                )
            release.views[LATEST_VIEW] = _LATEST_RESULTS_SQL.format(
                log=f"{{namespace}}.{table_name}"
            )
            yield release


def _pop_matching_results(release: Release, results_df: DataFrame) -> DataFrame:
    """Remove and return the stored log rows that match `results_df` on run, layer and dataset."""
    table_name = CHECK_RESULTS.name
    keys_df = materialize(results_df.select(*_OVERWRITE_KEY).distinct())
    affected_folders = release.folders_of(
        table_name, lambda df: df.join(keys_df, _OVERWRITE_KEY, "left_semi")
    )
    if not affected_folders:
        return results_df.limit(0)
    stored_df = release.read(table_name, affected_folders)
    unmatched_df = CHECK_RESULTS.conform(
        stored_df.join(keys_df, _OVERWRITE_KEY, "left_anti")
    )
    release.append(
        table_name, unmatched_df, CHECK_RESULTS.comment, instead_of=affected_folders
    )
    return stored_df.join(keys_df, _OVERWRITE_KEY, "left_semi")
