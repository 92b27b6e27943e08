"""Data profiling of the raw tables, used to choose column types, missing-value placeholders and valid ranges."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.text import (
    as_decimal,
    is_placeholder,
    accepted_values_sql,
    pack_columns,
    quoted,
)
from coursemart.operators.relations import count_rows_per_key, union_all
from coursemart.schemas import (
    ACCEPTED_VALUES,
    COURSE_COLUMNS,
    SOURCE_COLUMNS,
    SOURCE_KEYS,
)
from coursemart.session import create_small_df
from coursemart.sources.exports import Tables

_ALL_COLUMNS = [
    (dataset, column)
    for dataset, columns in SOURCE_COLUMNS.items()
    for column in columns
]
CATEGORICAL_COLUMNS = (*COURSE_COLUMNS, *ACCEPTED_VALUES, "region", "is_banked")


def _build_column_lookup(spark: SparkSession) -> DataFrame:
    """Map each `column_no` to its dataset and column name. The number is cheaper to group by than the two names."""
    lookup_rows = [(index, *column) for index, column in enumerate(_ALL_COLUMNS)]
    return create_small_df(
        spark, lookup_rows, "column_no int, dataset string, column_name string"
    )


def _count_values(
    raw_tables: Tables, subset: Collection[str] | None = None
) -> DataFrame:
    """Return the `row_count` of each distinct `value` in the source columns, scanning each table once."""

    def count_dataset_values(dataset: str) -> DataFrame:
        columns = [
            column
            for column in SOURCE_COLUMNS[dataset]
            if subset is None or column in subset
        ]
        stack_args = ", ".join(
            f"{_ALL_COLUMNS.index((dataset, column))}, {column}" for column in columns
        )
        unpivoted_df = raw_tables[dataset].selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_no, value)"
        )
        return count_rows_per_key(unpivoted_df, ["column_no", "value"])

    return union_all(map(count_dataset_values, SOURCE_COLUMNS))


def profile_columns(raw_tables: Tables) -> DataFrame:
    """Return each source column's row, null, placeholder, distinct, numeric and negative counts, and numeric range.

    Each distinct string is parsed as a number only once, however often it occurs.
    """
    value_counts_df = _count_values(raw_tables).withColumn(
        "number", F.expr(as_decimal("value"))
    )
    count_exprs = {
        "row_count": "sum(row_count)",
        "nulls": "sum(row_count) FILTER (WHERE value IS NULL)",
        "sentinels": f"sum(row_count) FILTER (WHERE {is_placeholder('value')})",
        "distinct_values": "count(value)",
        "numeric_values": "sum(row_count) FILTER (WHERE number IS NOT NULL)",
        "negative_values": "sum(row_count) FILTER (WHERE number < 0)",
    }
    stats_df = value_counts_df.groupBy("column_no").agg(
        *[F.expr(expr).alias(name) for name, expr in count_exprs.items()],
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    profile_df = _build_column_lookup(stats_df.sparkSession).join(
        stats_df, "column_no", "left"
    )
    return profile_df.drop("column_no").fillna(0, list(count_exprs))


def count_categories(raw_tables: Tables) -> DataFrame:
    """Count the rows for each value of every categorical column, to help diagnose a failed domain check.

    `is_accepted` is null for a null value, and for a column that has no list of accepted values.
    """
    value_counts_df = _count_values(raw_tables, CATEGORICAL_COLUMNS)
    when_clauses = " ".join(
        f"WHEN {quoted(column)} THEN value IN {accepted_values_sql(column)}"
        for column in ACCEPTED_VALUES
    )
    return value_counts_df.join(
        _build_column_lookup(value_counts_df.sparkSession), "column_no"
    ).selectExpr(
        "dataset",
        "column_name",
        "value",
        "row_count",
        f"CASE column_name {when_clauses} END AS is_accepted",
    )


def profile_keys(raw_tables: Tables) -> DataFrame:
    """Count duplicate keys in each table, distinguishing exact duplicates from conflicting rows.

    Exact duplicates suggest a repeated delivery. Conflicting rows suggest corrections or, for sessions, several visits.
    """

    def profile_dataset(dataset: str) -> DataFrame:
        non_key_columns = [
            column
            for column in SOURCE_COLUMNS[dataset]
            if column not in SOURCE_KEYS[dataset]
        ]
        packed_df = raw_tables[dataset].selectExpr(
            f"{pack_columns(SOURCE_KEYS[dataset])} AS key",
            f"{pack_columns(non_key_columns)} AS content",
        )
        key_counts_df = (
            count_rows_per_key(packed_df, ["key", "content"])
            .groupBy("key")
            .agg(
                F.expr("sum(row_count) AS occurrences"), F.expr("count(*) AS variants")
            )
        )
        return key_counts_df.selectExpr(
            f"{quoted(dataset)} AS dataset",
            "sum(occurrences) AS row_count",
            "count(*) AS distinct_keys",
            "count_if(occurrences > 1) AS repeated_keys",
            "count_if(variants > 1) AS disagreeing_keys",
            "sum(occurrences - 1) AS surplus_rows",
            "sum(occurrences - variants) AS exact_copies",
            "max(occurrences) AS most_rows_per_key",
        )

    return union_all(map(profile_dataset, SOURCE_KEYS)).fillna(0)
