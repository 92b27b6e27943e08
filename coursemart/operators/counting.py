"""Exact, bitmap-based distinct counts for dense integers, such as days and surrogate keys.

Each bitmap word covers 64 consecutive values, one bit each. Words are partially aggregated with `bit_or`, so far
fewer rows are shuffled than with `count(DISTINCT ...)`, and a skewed group is distributed across its words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TwoPhaseAggregate = tuple[Column, Callable[[str], Column]]


def _bitmap_word_index(column: str) -> Column:
    return F.expr(f"shiftright({column}, 6) AS _word")


def _bitmap_word_agg(column: str) -> Column:
    return F.expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS _bits")


def count_distinct_integers(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    output_column: str,
    **aggregates: TwoPhaseAggregate,
) -> DataFrame:
    """Count the distinct non-null values of `column` per `group_by` group, as `output_column`.

    Additional `aggregates` are computed in the same pass. Each pairs a partial aggregate with the function that
    merges its results, such as `sum` or `max`.
    """
    bitmaps = df.groupBy(*group_by, _bitmap_word_index(column)).agg(
        _bitmap_word_agg(column),
        *[partial_agg.alias(alias) for alias, (partial_agg, _) in aggregates.items()],
    )
    return bitmaps.groupBy(*group_by).agg(
        F.expr(f"coalesce(sum(bit_count(_bits)), 0) AS {output_column}"),
        *[merge(alias).alias(alias) for alias, (_, merge) in aggregates.items()],
    )


def all_distinct_integers(df: DataFrame, column: str) -> bool:
    """Return whether all values of `column` are non-null and unique."""
    bitmaps = df.groupBy(_bitmap_word_index(column)).agg(
        _bitmap_word_agg(column), F.expr("count(*) AS row_count")
    )
    return bitmaps.filter("NOT bit_count(_bits) <=> row_count").isEmpty()
