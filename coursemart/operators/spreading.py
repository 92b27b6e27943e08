"""Repartitioning for aggregations on high-cardinality keys, with a bounded number of rows per task."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 4_000_000
# Spark streams shuffle writes up to this many partitions and buffers them beyond it, so prefer larger tasks first.
_STREAMED_PARTITIONS = 200


def num_partitions_for(row_count: int) -> int:
    """Return the number of partitions to use for `row_count` rows."""
    return max(
        min(ceil(row_count / ROWS_PER_TASK), _STREAMED_PARTITIONS),
        ceil(row_count / MAX_ROWS_PER_TASK),
    )


def repartition_by_key(
    df: DataFrame, key: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition `df` by `key`, deriving the number of partitions from `row_count`, or `df.count()` if omitted.

    A plain `groupBy` holds all keys of a file split in memory, which can be tens of millions, and then all keys of a
    shuffle partition. Grouping the result by `key` needs no further shuffle and holds only one partition's keys. All
    rows with the same key go to one task, so do not use this for skewed keys.
    """
    num_partitions = num_partitions_for(df.count() if row_count is None else row_count)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *key
    )
