"""Jobs that report latest and historical results from the log in `source_dir`, or import it into a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.times import timestamp_ntz_literal
from coursemart.quality import reports
from coursemart.quality.dashboard import refresh_dashboard
from coursemart.quality.log import ResultsLog, get_latest_results, publish_latest_view
from coursemart.quality.volume import volume_history
from coursemart.schemas import CHECK_RESULTS
from coursemart.sources.exports import read_check_history, table_path
from coursemart.sources.warehouse import Warehouse


def _read_latest_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return get_latest_results(read_check_history(spark, source_dir))


def _publish_view(spark: SparkSession, source_dir: str) -> None:
    publish_latest_view(
        spark, f"parquet.`{table_path(source_dir, CHECK_RESULTS.name)}`"
    )


def dq_latest_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all results of each layer's latest run and publish them as the temporary view `dq_latest`."""
    _publish_view(spark, source_dir)
    return _read_latest_results(spark, source_dir)


def dq_dashboard_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the latest results view, overwrite the dashboard tables, and return the tile measures."""
    _publish_view(spark, source_dir)
    history_df = read_check_history(spark, source_dir)
    return refresh_dashboard(
        Warehouse.open(spark, warehouse_dir), get_latest_results(history_df), history_df
    )["tile_measures"]


def dq_health_by_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each layer's overall health (HEALTHY, REVIEW or STOP) based on its latest run."""
    return reports.health_by_layer(_read_latest_results(spark, source_dir))


def dq_results_by_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the latest runs by dataset, ordered by failure and warning counts."""
    return reports.results_by_dataset(_read_latest_results(spark, source_dir))


def dq_results_by_check_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the latest runs by check type, ordered by failure and warning counts."""
    return reports.results_by_check_type(_read_latest_results(spark, source_dir))


def dq_open_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the failures and warnings from the latest runs, most severe first."""
    return reports.open_issues(_read_latest_results(spark, source_dir))


def dq_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the measurement and reconciliation metrics from the latest runs."""
    return reports.measurements(_read_latest_results(spark, source_dir))


def dq_context_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest runs' informational metrics, such as missing bands or banked scores, which never fail."""
    return reports.context_figures(_read_latest_results(spark, source_dir))


def dq_mart_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the failures, warnings and measurements from the mart layer's latest run."""
    return reports.findings(
        get_latest_results(
            read_check_history(spark, source_dir).filter("layer = 'mart'")
        )
    )


def dq_click_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the click total and reconciliation status from each layer's latest run."""
    return reports.click_reconciliation(_read_latest_results(spark, source_dir))


def dq_quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the pass rate, warning count and failure count of every run, newest first."""
    return reports.quality_trend(read_check_history(spark, source_dir))


def dq_exit_gates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the failed checks of every run that failed its quality gate."""
    return reports.exit_gates(read_check_history(spark, source_dir))


def dq_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the check counts, pass rate and overall status of every run."""
    return reports.run_summary(read_check_history(spark, source_dir))


def dq_run_report(
    spark: SparkSession, source_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return one run's results and overall status, defaulting to the run with the most failures.

    The run's failed checks are also published as the temporary view `dq_run_exit_gate`.
    """
    history_df = read_check_history(spark, source_dir)
    run_df = history_df.filter(
        F.col("run_id")
        == (reports.get_most_failed_run_id(history_df) if run_id is None else run_id)
    )
    reports.exit_gates(run_df).createOrReplaceTempView("dq_run_exit_gate")
    return reports.run_report(run_df)


def dq_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return status changes between each layer's last two runs: regressions, fixes, and checks that didn't run."""
    return reports.status_changes(read_check_history(spark, source_dir))


def dq_history_by_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each layer's results across all runs."""
    return reports.history_by_layer(read_check_history(spark, source_dir))


def dq_status_rescore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare logged statuses with those recomputed under the strict and tolerant rules."""
    return reports.status_rescore(read_check_history(spark, source_dir))


def dq_volume_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the changes in each dataset's row count between consecutive runs."""
    return volume_history(read_check_history(spark, source_dir))


def dq_results_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the log into a warehouse, keeping the latest result per run and check, and return the stored log.

    The log is split into two batches at the midpoint of its time range. The second batch is applied twice to
    simulate a retry; the upsert is idempotent, so this creates no duplicates.
    """
    history_df = read_check_history(spark, source_dir)
    results_log = ResultsLog(Warehouse.open(spark, warehouse_dir))
    min_ts, max_ts = history_df.agg(F.min("executed_at"), F.max("executed_at")).first()
    in_second_half = (
        F.col("executed_at") >= timestamp_ntz_literal(min_ts + (max_ts - min_ts) / 2)
        if min_ts
        else F.lit(True)
    )
    for batch_filter in (~in_second_half, in_second_half, in_second_half):
        results_log.upsert(history_df.filter(batch_filter))
    return results_log.rows()
