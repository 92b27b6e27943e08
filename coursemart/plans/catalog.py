"""Row counts of the catalog tables as independent jobs update a shared warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.analytics.build import ANALYTICS_TABLES, build_analytics
from coursemart.clean.build import build_clean
from coursemart.functions.text import quoted
from coursemart.functions.times import timestamp_ntz_literal
from coursemart.mart.build import build_mart
from coursemart.mart.jobs import DEFAULT_CUTOFF
from coursemart.operators.figures import Figures
from coursemart.operators.relations import union_all
from coursemart.operators.staging import materialize_in_memory
from coursemart.plans.refresh import LAYER_TABLES
from coursemart.quality import log
from coursemart.quality.runs import check_layer
from coursemart.raw.load import build_raw_table_comment
from coursemart.schemas import CHECK_RESULTS
from coursemart.session import run_concurrently
from coursemart.sources.exports import Tables, read_raw_tables
from coursemart.sources.warehouse import Warehouse


def catalog_row_counts(warehouse: Warehouse) -> DataFrame:
    """Count each catalog table's current rows. The results log and latest-runs view appear as raw, with failure totals."""
    metrics = Figures()

    def build_report_row(
        namespace: str, name: str, layer: str, display_name: str
    ) -> dict[str, str]:
        df = warehouse.spark.table(f"{warehouse.namespace(namespace)}.{name}")
        return {
            "layer": quoted(layer),
            "table_name": quoted(display_name),
            "row_count": metrics.of(df),
            "total_failures": (
                metrics.of(df, "sum(fail_count)")
                if namespace == log.LAYER
                else "bigint(NULL)"
            ),
        }

    table_rows = [
        build_report_row(layer, name, layer, name)
        for layer, names in LAYER_TABLES.items()
        for name in names
    ]
    results_row = build_report_row(
        log.LAYER, CHECK_RESULTS.name, "raw", CHECK_RESULTS.name
    )
    latest_results_row = build_report_row(
        log.LAYER, log.LATEST_VIEW, "raw", "dq_latest_results"
    )
    return materialize_in_memory(
        metrics.table([*table_rows, results_row, latest_results_row])
    )


def _store_raw(warehouse: Warehouse, raw: Tables, load_filter: Column) -> None:
    batch = {name: df.filter(load_filter) for name, df in raw.items()}
    with warehouse.release("raw") as release:
        run_concurrently(
            warehouse.spark,
            lambda name: release.append(
                name, batch[name], build_raw_table_comment(name)
            ),
            batch,
        )


def _run_jobs(warehouse: Warehouse) -> None:
    """Check the raw layer and rebuild downstream layers. Each job reads stored tables and publishes independently."""
    check_layer(log.ResultsLog(warehouse), "raw", {"raw": warehouse.tables("raw")})
    build_clean(warehouse, warehouse.tables("raw"))
    build_mart(warehouse, warehouse.tables("clean"), stored=True)
    for name in ANALYTICS_TABLES:
        build_analytics(warehouse, warehouse.tables("mart"), [name])


def warehouse_catalog(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Populate an empty warehouse in two loads and report the catalog row counts after each.

    The first load has the raw rows ingested before `cutoff`, and the second the rest. Quality gates are not enforced.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    raw = read_raw_tables(spark, source_dir)
    if warehouse.tables("raw"):
        raise ValueError(
            f"{warehouse.root} has raw tables already, which these loads would double"
        )
    is_before_cutoff = F.col("_ingested_at") < timestamp_ntz_literal(cutoff)
    reports = []
    for load_no, load_filter in enumerate(
        [is_before_cutoff, ~is_before_cutoff.eqNullSafe(True)], start=1
    ):
        _store_raw(warehouse, raw, load_filter)
        _run_jobs(warehouse)
        reports.append(
            catalog_row_counts(warehouse).select(F.lit(load_no).alias("load_no"), "*")
        )
    return union_all(reports)
