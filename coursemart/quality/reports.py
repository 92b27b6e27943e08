"""Data quality reports. Each takes rows from the results log: the full history, the latest runs, or a single run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemart.functions.numbers import percentage, round_half_up
from coursemart.operators.relations import skew_safe_sort
from coursemart.operators.staging import materialize
from coursemart.quality.scoring import FAIL_RATE, STATUS_SORT_ORDER, check_status

_CHECK_COLUMNS = ("dataset", "check_name", "check_type")
_COUNT_COLUMNS = ("fail_count", "total_count")

# Aggregate expressions shared by all summary reports.
_SUMMARY_AGGREGATES = {
    "checks_run": "count(*)",
    "checks_scored": "count_if(status != 'INFO')",
    "passed": "count_if(status = 'PASS')",
    "warnings": "count_if(status = 'WARN')",
    "failed": "count_if(status = 'FAIL')",
    "measurements": "count_if(status = 'INFO')",
    "first_checked": "min(executed_at)",
    "last_checked": "max(executed_at)",
}

_CHANGE_TYPE_SQL = """
    CASE
        WHEN latest_status IS NULL THEN 'not_run'
        WHEN previous_status = 'WARN' AND latest_status = 'FAIL' THEN 'worse'
        WHEN previous_status = 'FAIL' AND latest_status = 'WARN' THEN 'better'
        WHEN latest_status IN ('FAIL', 'WARN') THEN 'new_problem'
        WHEN previous_status IN ('FAIL', 'WARN') AND latest_status = 'PASS' THEN 'fixed'
        ELSE 'other'
    END"""


def _summarize_results(results_df: DataFrame, *group_columns: str) -> DataFrame:
    """Compute all summary aggregates, the pass rate and the overall status. Spark prunes unselected columns."""
    summary_df = results_df.groupBy(*group_columns).agg(
        *[
            F.expr(f"{agg_sql} AS {name}")
            for name, agg_sql in _SUMMARY_AGGREGATES.items()
        ]
    )
    return summary_df.select(
        "*",
        round_half_up(percentage(F.col("passed"), F.col("checks_scored")), 1).alias(
            "pass_rate_pct"
        ),
        F.expr(
            "CASE WHEN failed > 0 THEN 'STOP' WHEN warnings > 0 THEN 'REVIEW' ELSE 'HEALTHY' END AS verdict"
        ),
    )


def _to_percent(fraction: str) -> Column:
    return round_half_up(F.col(fraction) * 100, 4).alias(fraction)


def health_by_layer(results_df: DataFrame) -> DataFrame:
    """Return each layer's overall health: HEALTHY, REVIEW or STOP."""
    return _summarize_results(results_df, "layer").selectExpr(
        "layer",
        "checks_run",
        "passed",
        "warnings",
        "failed",
        "pass_rate_pct",
        "verdict AS overall_health",
        "last_checked",
    )


def results_by_dataset(results_df: DataFrame) -> DataFrame:
    """Summarize scored checks by layer and dataset, ordered by descending failure and warning counts."""
    return (
        _summarize_results(results_df.filter("status != 'INFO'"), "layer", "dataset")
        .select("layer", "dataset", "failed", "warnings", "passed")
        .orderBy(F.desc("failed"), F.desc("warnings"), "dataset")
    )


def results_by_check_type(results_df: DataFrame) -> DataFrame:
    """Summarize scored checks by check type, ordered by descending failure and warning counts."""
    return (
        _summarize_results(results_df.filter("status != 'INFO'"), "check_type")
        .selectExpr("check_type", "failed", "warnings", "checks_run AS total_checks")
        .orderBy(F.desc("failed"), F.desc("warnings"))
    )


def run_summary(results_df: DataFrame) -> DataFrame:
    """Return the check counts, pass rate and overall status of each run."""
    return _summarize_results(results_df, "run_id").selectExpr(
        "run_id",
        "checks_run",
        "passed",
        "warnings",
        "failed",
        "measurements",
        "pass_rate_pct",
        "verdict AS overall",
    )


def quality_trend(results_df: DataFrame) -> DataFrame:
    """Summarize results by run and layer, newest first. Pass rates rise as a suite grows, so compare counts too."""
    return (
        _summarize_results(results_df, "run_id", "layer")
        .withColumnRenamed("first_checked", "run_at")
        .select(
            "run_id",
            "layer",
            "run_at",
            "checks_scored",
            "pass_rate_pct",
            "warnings",
            "failed",
        )
        .orderBy(F.desc("run_at"))
    )


def gate_verdicts(results_df: DataFrame) -> DataFrame:
    """Return whether the quality gate passed for each run and layer."""
    return _summarize_results(results_df, "run_id", "layer").selectExpr(
        "run_id",
        "layer",
        "last_checked AS decided_at",
        "failed",
        "warnings",
        "failed = 0 AS gate_open",
    )


def history_by_layer(results_df: DataFrame) -> DataFrame:
    """Return all-time run and result counts per layer. These show how much was checked, not current health."""
    runs_df = _summarize_results(results_df, "layer", "run_id")
    return runs_df.groupBy("layer").agg(
        F.count("*").alias("runs"),
        *[
            F.sum(column).alias(column)
            for column in ("checks_run", "passed", "warnings", "failed")
        ],
        F.max("last_checked").alias("last_run"),
    )


def open_issues(results_df: DataFrame) -> DataFrame:
    """Return failures, then warnings, with their owners, ordered by descending failure rate within each status."""
    percent_columns = map(_to_percent, ["fail_pct", "threshold_pct"])
    issues_df = results_df.filter("status IN ('FAIL', 'WARN')")
    report_df = issues_df.select(
        "layer",
        *_CHECK_COLUMNS,
        "status",
        *_COUNT_COLUMNS,
        *percent_columns,
        "owner",
        "details",
    )
    return skew_safe_sort(
        report_df, F.expr(STATUS_SORT_ORDER), F.desc_nulls_last("fail_pct")
    )


def findings(results_df: DataFrame) -> DataFrame:
    """Return failures, warnings and measurements, in that order."""
    findings_df = results_df.filter("status IN ('FAIL', 'WARN', 'INFO')")
    report_df = findings_df.select(
        *_CHECK_COLUMNS,
        "status",
        *_COUNT_COLUMNS,
        _to_percent("fail_pct"),
        "metric_value",
        "details",
    )
    return skew_safe_sort(
        report_df,
        F.expr(STATUS_SORT_ORDER),
        F.desc_nulls_last("fail_pct"),
        "dataset",
        "check_name",
    )


def get_most_failed_run_id(results_df: DataFrame) -> str | None:
    """Return the ID of the run with the most failures, breaking ties by smallest ID, or None if there are no runs."""
    most_failed_run = (
        _summarize_results(results_df, "run_id")
        .orderBy(F.desc("failed"), "run_id")
        .select("run_id")
        .first()
    )
    return most_failed_run and most_failed_run.run_id


def run_report(run_df: DataFrame) -> DataFrame:
    """Return one run's results with its check count, pass rate and overall status, failures first and passes last."""
    metric_columns = (*_COUNT_COLUMNS, _to_percent("fail_pct"), "metric_value")
    results_df = run_df.select(
        "run_id", "layer", *_CHECK_COLUMNS, "status", *metric_columns, "details"
    )
    report_df = results_df.join(
        run_summary(run_df).select("run_id", "checks_run", "pass_rate_pct", "overall"),
        "run_id",
    )
    status_rank = F.expr(
        "CASE status WHEN 'FAIL' THEN 0 WHEN 'WARN' THEN 1 WHEN 'INFO' THEN 2 ELSE 3 END"
    )
    return skew_safe_sort(
        report_df, status_rank, F.desc_nulls_last("fail_pct"), "dataset", "check_name"
    )


def status_changes(results_df: DataFrame) -> DataFrame:
    """Return the checks whose status changed between each layer's last two runs, with the change type.

    Runs with the same end time are treated as one. Within a run, each check's latest result is used, with ties
    broken by the most severe status. A check that is missing from a run has a null status for that run.
    """
    runs_df = results_df.groupBy("layer", "run_id").agg(
        F.max("executed_at").alias("run_at")
    )
    layer_window = Window.partitionBy("layer")
    runs_df = runs_df.withColumn(
        "age", F.dense_rank().over(layer_window.orderBy(F.desc("run_at")))
    ).filter("age <= 2")
    timestamp_columns = {
        "previous_run_at": F.min("run_at").over(layer_window),
        "latest_run_at": F.max("run_at").over(layer_window),
    }
    # Materialize the runs so Spark knows they are small enough to broadcast, avoiding a shuffle of the history.
    runs_df = materialize(
        runs_df.withColumns(timestamp_columns).filter("previous_run_at < latest_run_at")
    )
    sort_key_sql = f"struct(run_at - executed_at AS staleness, {STATUS_SORT_ORDER} AS mildness, status)"
    check_key = ("layer", "dataset", "check_name")
    statuses_df = (
        results_df.join(runs_df, ["layer", "run_id"])
        .groupBy(*check_key, *timestamp_columns)
        .agg(
            F.expr(f"min(if(age = 2, {sort_key_sql}, NULL)).status AS previous_status"),
            F.expr(f"min(if(age = 1, {sort_key_sql}, NULL)).status AS latest_status"),
        )
    )
    changed_df = statuses_df.filter("NOT previous_status <=> latest_status")
    return changed_df.selectExpr(
        *check_key,
        "previous_status",
        "latest_status",
        f"{_CHANGE_TYPE_SQL} AS change",
        *timestamp_columns,
    )


def exit_gates(results_df: DataFrame) -> DataFrame:
    """Return the failed checks of each run. Runs that passed the quality gate have no rows."""
    failed_df = results_df.filter("status = 'FAIL'")
    report_df = failed_df.select(
        "run_id",
        "layer",
        *_CHECK_COLUMNS,
        *_COUNT_COLUMNS,
        _to_percent("fail_pct"),
        "details",
    )
    return skew_safe_sort(report_df, "run_id", "dataset", "check_type", "check_name")


def measurements(results_df: DataFrame) -> DataFrame:
    """Return the measurement and reconciliation metrics, which the next layer must reproduce."""
    metrics_df = results_df.filter("check_type IN ('MEASURE', 'RECONCILIATION')")
    report_df = metrics_df.select(
        "layer", "dataset", "check_name", "metric_value", "details"
    )
    return skew_safe_sort(report_df, "dataset", "check_name")


def context_figures(results_df: DataFrame) -> DataFrame:
    """Return the metrics recorded by informational checks, with the number of rows evaluated."""
    metrics_df = results_df.filter("severity = 'INFO'")
    report_df = metrics_df.select(
        "layer", "dataset", "check_name", "metric_value", "total_count", "details"
    )
    return skew_safe_sort(report_df, F.desc("layer"), "dataset", "check_name")


def click_reconciliation(results_df: DataFrame) -> DataFrame:
    """Return each layer's recorded click total. Equal totals mean no activity was lost or duplicated between layers."""
    totals_df = results_df.filter(
        "check_name IN ('reconciliation_total_clicks', 'clicks_raw_to_mart')"
    )
    return totals_df.select("layer", "check_name", "status", "metric_value", "details")


def status_rescore(results_df: DataFrame) -> DataFrame:
    """Count results by layer, logged status, and the statuses recomputed under the strict and tolerant rules.

    Volume checks are excluded because they use a separate rule.
    """
    grouped_results = results_df.filter("check_type != 'VOLUME'").groupBy(
        "layer",
        F.col("status").alias("logged_status"),
        F.expr(check_status(tolerant=False)).alias("strict_status"),
        F.expr(check_status(tolerant=True)).alias("tolerant_status"),
    )
    return grouped_results.agg(
        F.count("*").alias("results"), F.expr(f"max({FAIL_RATE}) AS max_share")
    )
