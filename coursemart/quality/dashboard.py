"""Precomputed tables for the data quality dashboard, ready for a BI tool to filter and visualize."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.quality import reports
from coursemart.session import run_concurrently
from coursemart.sources.exports import Tables
from coursemart.sources.warehouse import Warehouse

DIMENSIONS = ("layer", "dataset", "check_type", "run_id")

# Unlike in the reports, this pass rate filters on severity: a volume check without a baseline counts as not passed.
MEASURES = {
    "checks_run": "count(*)",
    "pass_count": "count_if(status = 'PASS')",
    "warn_count": "count_if(status = 'WARN')",
    "fail_count_total": "count_if(status = 'FAIL')",
    "issue_count": "count_if(status IN ('WARN', 'FAIL'))",
    "pass_rate_pct": "avg(if(status = 'PASS', 100, 0)) FILTER (WHERE severity != 'INFO')",
    "total_failures": "sum(fail_count)",
    "latest_check_time": "max(executed_at)",
}


def tile_measures(results_df: DataFrame) -> DataFrame:
    """Aggregate every measure by dimension and value, with a grand total under the dimension 'all'."""
    stack_args = ", ".join(
        ["'all', 'all'", *(f"'{dimension}', {dimension}" for dimension in DIMENSIONS)]
    )
    return (
        results_df.selectExpr(
            "*", f"stack({len(DIMENSIONS) + 1}, {stack_args}) AS (dimension, value)"
        )
        .groupBy("dimension", "value")
        .agg(*[F.expr(f"{measure} AS {name}") for name, measure in MEASURES.items()])
    )


def refresh_dashboard(
    warehouse: Warehouse, latest_df: DataFrame, history_df: DataFrame
) -> Tables:
    """Replace all dashboard tables in a single release so that all tiles reflect the same runs."""
    tables = {
        "tile_measures": (
            tile_measures(latest_df),
            "Counts, pass rate and freshness of the latest runs.",
        ),
        "open_issues": (
            reports.open_issues(latest_df),
            "Failures and warnings of the latest runs.",
        ),
        "measurements": (
            reports.measurements(latest_df),
            "Figures that the latest runs recorded.",
        ),
        "context_figures": (
            reports.context_figures(latest_df),
            "Counts that explain the data but can't fail.",
        ),
        "click_reconciliation": (
            reports.click_reconciliation(latest_df),
            "The click total of each layer.",
        ),
        "quality_trend": (
            reports.quality_trend(history_df),
            "Pass rate, warnings and failures of every run.",
        ),
    }
    with warehouse.release("dashboard") as release:
        return run_concurrently(
            warehouse.spark, lambda name: release.replace(name, *tables[name]), tables
        )
