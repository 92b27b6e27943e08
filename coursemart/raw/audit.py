"""Audit loads by reconciling raw row counts with source line counts, and evaluate each load's quality gate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.operators.relations import union_all
from coursemart.quality.scoring import STATUS_SORT_ORDER
from coursemart.raw.ledger import get_delivery_counts
from coursemart.schemas import DATASETS
from coursemart.session import create_small_df


def audit_load(
    datasets: Sequence[str], ledger_df: DataFrame, held_back_df: DataFrame
) -> DataFrame:
    """Return one audit row per dataset: FAIL if row and source line counts differ, WARN if any row had extra fields.

    Counts are summed from the ledger. A delivery in `held_back_df` also fails its dataset, and the audit row
    reports the first such delivery.
    """
    datasets_df = create_small_df(
        ledger_df.sparkSession, zip(datasets), "dataset string"
    )
    delivery_counts_df = (
        get_delivery_counts(ledger_df)
        .filter(F.col("dataset").isin(*datasets))
        .withColumn("files", F.lit(1))
    )
    count_columns = ("files", "source_data_lines", "rows_loaded", "rows_rescued")
    fail_condition = "row_delta != 0 OR held_back IS NOT NULL"
    return (
        union_all(
            [
                datasets_df,
                delivery_counts_df,
                held_back_df.selectExpr("dataset", "delivery AS held_back"),
            ]
        )
        .groupBy("dataset")
        .agg(
            *[
                F.expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in count_columns
            ],
            F.expr("min(held_back) held_back"),
        )
        .selectExpr("*", "rows_loaded - source_data_lines AS row_delta")
        .selectExpr(
            "*",
            f"if({fail_condition}, 'FAIL', if(rows_rescued > 0, 'WARN', 'PASS')) AS status",
        )
    )


def sort_by_severity(audit_df: DataFrame) -> DataFrame:
    """Sort a load's audit rows for display: failures, then warnings, then the rest."""
    count_columns = ("source_data_lines", "rows_loaded", "rows_rescued", "row_delta")
    return audit_df.select("dataset", *count_columns, "status", "held_back").orderBy(
        F.expr(STATUS_SORT_ORDER), "dataset"
    )


def summarize_load_gates(audit_df: DataFrame) -> DataFrame:
    """Summarize the audit for each load. The gate passes if every dataset was audited exactly once and none failed.

    `doubled_loads` counts the tables with exactly twice as many rows as their source files have data lines.
    """
    loads_df = audit_df.groupBy("ingest_batch_id").agg(
        F.expr("max(audited_at) AS audited_at"),
        F.expr("count(*) AS audit_rows"),
        F.expr("count(DISTINCT dataset) AS datasets"),
        F.expr("count_if(status = 'FAIL') AS failed"),
        F.expr("count_if(status = 'WARN') AS warnings"),
        F.expr(
            "count_if(source_data_lines > 0 AND source_data_lines = row_delta) AS doubled_loads"
        ),
        F.expr("coalesce(sum(rows_rescued), 0) AS rows_rescued"),
    )
    is_complete = f"audit_rows = {len(DATASETS)} AND datasets = {len(DATASETS)}"
    return loads_df.selectExpr("*", f"{is_complete} AND failed = 0 AS gate_open")
