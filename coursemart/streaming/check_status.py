"""The latest status of each data quality check, updated incrementally from a stream of check results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursemart.quality.scoring import STATUS_SORT_ORDER
from coursemart.sources.warehouse import Warehouse
from coursemart.streaming.running import RunningAggregateTable

_CHECK_KEY = ("layer", "dataset", "check_name")

CHECK_STATUS = RunningAggregateTable(
    "check_status",
    "One row per check, with its newest status and how often it has failed.",
    reads=(*_CHECK_KEY, "status", "executed_at"),
    key=_CHECK_KEY,
    totals={
        "_newest": "min",
        "last_checked": "max",
        "last_passed": "max",
        "results": "sum",
        "failed": "sum",
        "warnings": "sum",
    },
    derived={"status": "_newest.status"},
)


def _aggregate_batch(batch: DataFrame) -> DataFrame:
    per_status_df = batch.groupBy(*_CHECK_KEY, "status").agg(
        F.max("executed_at").alias("last_checked"), F.count("*").alias("results")
    )
    age_expr = "TIMESTAMP_NTZ '1970-01-01' - last_checked"
    return per_status_df.selectExpr(
        "*",
        f"struct({age_expr} AS age, {STATUS_SORT_ORDER} AS mildness, status) AS _newest",
        "if(status = 'PASS', last_checked, NULL) AS last_passed",
        "if(status = 'FAIL', results, 0) AS failed",
        "if(status = 'WARN', results, 0) AS warnings",
    )


def follow_check_status(
    warehouse: Warehouse, results: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the check status query. Late results never override newer ones; ties resolve to the most severe status."""
    return CHECK_STATUS.follow(warehouse, results, _aggregate_batch, every)
