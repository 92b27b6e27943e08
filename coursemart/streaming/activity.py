"""Streaming aggregates of raw session rows. Each function starts a query; see `RunningAggregateTable.follow`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coursemart.analytics.activity import WEEKLY_KEY, weekly_totals
from coursemart.clean.tables import cast_raw_columns
from coursemart.functions.text import as_bigint
from coursemart.mart.models import MODELS
from coursemart.quality.raw_suites import SESSION_RULES
from coursemart.schemas import DAILY_KEY, SOURCE_COLUMNS
from coursemart.sources.exports import Tables
from coursemart.sources.warehouse import Warehouse
from coursemart.streaming.running import RunningAggregateTable

# Store clicks as exact decimals so results don't depend on batching: only a final total that overflows 64 bits is null.
_EXACT_DECIMAL_TYPE = "DECIMAL(38)"

DAILY_CLICKS = RunningAggregateTable(
    "daily_clicks",
    "One row per student, course, resource and day with activity, as in the clean layer.",
    reads=(*SOURCE_COLUMNS["student_vle"], "_ingested_at"),
    key=DAILY_KEY,
    totals={"sum_click": "sum", "source_rows": "sum", "last_ingested_at": "max"},
    derived={
        "sum_click": "try_cast(sum_click AS BIGINT)",
        "had_multiple_records": "source_rows > 1",
    },
    many_keys=True,
)

WEEKLY_ACTIVITY = RunningAggregateTable(
    "weekly_activity",
    "One row per course, activity type and course week, with its sessions and clicks.",
    reads=SOURCE_COLUMNS["student_vle"],
    key=WEEKLY_KEY,
    totals={"sessions": "sum", "total_clicks": "sum"},
    derived={"total_clicks": "try_cast(total_clicks AS BIGINT)"},
)

FILE_CHECKS = RunningAggregateTable(
    "file_checks",
    "One row per source file of sessions, with its defects and its verdict.",
    reads=(*SOURCE_COLUMNS["student_vle"], "_rescued_data", "_source_file"),
    key=("source_file",),
    totals=dict.fromkeys(
        [
            "total_count",
            "incomplete",
            "bad_clicks",
            "bad_dates",
            "rescued",
            "total_clicks",
        ],
        "sum",
    ),
    derived={
        "total_clicks": "try_cast(total_clicks AS BIGINT)",
        "status": "CASE WHEN incomplete + bad_clicks + bad_dates > 0 THEN 'FAIL' "
        "WHEN rescued > 0 THEN 'WARN' ELSE 'PASS' END",
    },
)


def follow_daily_clicks(
    warehouse: Warehouse, sessions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate incoming sessions into daily click totals, including late-arriving data for past days."""

    def transform_batch(batch_df: DataFrame) -> DataFrame:
        clicks_expr = f"CAST({as_bigint('sum_click')} AS {_EXACT_DECIMAL_TYPE})"
        return cast_raw_columns(
            batch_df,
            sum_click=clicks_expr,
            source_rows="1L",
            last_ingested_at="_ingested_at",
        )

    return DAILY_CLICKS.follow(warehouse, sessions, transform_batch, every)


def follow_weekly_activity(
    warehouse: Warehouse,
    sessions: DataFrame,
    mart: Tables | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate incoming sessions by week, using the dimensions in `mart` (default: the warehouse) at query start."""
    fact, mart = MODELS["fact_activity"], mart or warehouse.tables("mart")
    dimensions = {name: mart[name] for name in fact.dimensions}

    def transform_batch(batch_df: DataFrame) -> DataFrame:
        activity_df = fact.rows(
            {**dimensions, "student_vle": cast_raw_columns(batch_df)}, keyed=False
        )
        return weekly_totals(
            {**dimensions, "fact_activity": activity_df}
        ).withColumnRenamed("row_count", "sessions")

    return WEEKLY_ACTIVITY.follow(warehouse, sessions, transform_batch, every)


def follow_file_checks(
    warehouse: Warehouse, sessions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Validate incoming sessions against the raw layer's row-level rules and maintain a status per source file."""

    def transform_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(
            "_source_file AS source_file",
            "1L AS total_count",
            f"bigint({SESSION_RULES['incomplete']}) AS incomplete",
            f"bigint({SESSION_RULES['bad_clicks']}) AS bad_clicks",
            f"bigint({SESSION_RULES['bad_date']}) AS bad_dates",
            "bigint(_rescued_data IS NOT NULL) AS rescued",
            f"CAST(coalesce({as_bigint('sum_click')}, 0) AS {_EXACT_DECIMAL_TYPE}) AS total_clicks",
        )

    return FILE_CHECKS.follow(warehouse, sessions, transform_batch, every)
