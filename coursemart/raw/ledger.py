"""The ingestion ledger: a persistent log of which deliveries were loaded and how they have changed since.

It also stores their line and row counts, so that an audit doesn't have to rescan source files or raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.operators.relations import count_rows_per_key, union_all
from coursemart.schemas import DATASETS, Table
from coursemart.sources.exports import Tables
from coursemart.sources.landing import extract_delivery

VERSION_COLUMNS = ("dataset", "delivery", "modified_at", "size_bytes", "was_loaded")
LEDGER = Table(
    "deliveries",
    "One row each time that a load has counted or loaded a version of a delivery.",
    (
        *VERSION_COLUMNS,
        "source_data_lines",
        "rows_loaded",
        "rows_rescued",
        "load_no",
        "ingest_batch_id",
    ),
)


def _get_loaded_and_latest_versions(ledger_df: DataFrame) -> DataFrame:
    version = F.struct(
        "load_no",
        "modified_at",
        "size_bytes",
        "source_data_lines",
        "rows_loaded",
        "rows_rescued",
    )
    return ledger_df.groupBy("dataset", "delivery").agg(
        F.max(F.when(F.col("was_loaded"), version)).alias("loaded"),
        F.max(version).alias("latest"),
    )


def find_pending_versions(
    deliveries_df: DataFrame, ledger_df: DataFrame | None, reload_replaced: bool
) -> DataFrame:
    """Return the delivery versions to add to the ledger, flagged with `is_new` and `was_loaded` (whether to load them).

    A delivery is pending if it is new or has changed since it was last seen (last loaded, with `reload_replaced`).
    A new zero-byte delivery is skipped as not yet arrived, but a known one that was emptied counts as changed.
    """
    if ledger_df is None:
        return deliveries_df.filter("size_bytes > 0").selectExpr(
            "*", "true AS was_loaded", "true AS is_new"
        )
    baseline = "loaded" if reload_replaced else "latest"
    return (
        deliveries_df.join(
            _get_loaded_and_latest_versions(ledger_df), ["dataset", "delivery"], "left"
        )
        .filter(
            f"{baseline} IS NULL OR {baseline}.modified_at != modified_at OR {baseline}.size_bytes != size_bytes"
        )
        .withColumn("is_new", F.isnull("latest"))
        .filter("size_bytes > 0 OR NOT is_new")
        .selectExpr(
            *deliveries_df.columns,
            f"is_new OR {reload_replaced} AS was_loaded",
            "is_new",
        )
    )


def get_delivery_counts(ledger_df: DataFrame) -> DataFrame:
    """Return, for each delivery, the line count of its latest version and the row counts of its loaded version."""
    count_columns = (
        "latest.source_data_lines",
        "loaded.rows_loaded",
        "loaded.rows_rescued",
    )
    return _get_loaded_and_latest_versions(ledger_df).select(
        "dataset", "delivery", *count_columns
    )


def build_delivery_report(raw_tables: Tables) -> DataFrame:
    """Report each delivery's load number and loaded version, and reconcile its row count with its latest line count.

    A nonzero `row_delta` identifies deliveries that fail the audit: replaced after loading, or containing blank lines.
    """
    file_counts_df = union_all(
        count_rows_per_key(raw_tables[name], ["_source_file"])
        for name in DATASETS
        if name in raw_tables
    )
    delivery_counts_df = file_counts_df.groupBy(
        extract_delivery("_source_file").alias("delivery")
    ).agg(F.sum("row_count").alias("rows_loaded"))
    return (
        _get_loaded_and_latest_versions(raw_tables[LEDGER.name])
        .join(delivery_counts_df, "delivery", "left")
        .fillna({"rows_loaded": 0})
        .selectExpr(
            "dataset",
            "delivery",
            "loaded.load_no AS loaded_in_run",
            "loaded.modified_at AS loaded_version",
            "rows_loaded",
            "latest.source_data_lines",
            "rows_loaded - latest.source_data_lines AS row_delta",
        )
    )
