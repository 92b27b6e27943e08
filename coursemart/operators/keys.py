"""Gapless surrogate keys without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.operators.spreading import num_partitions_for
from coursemart.operators.staging import materialize, with_fixed_partitions

# monotonically_increasing_id stores the partition ID in the upper bits and the row position in the lower 33 bits.
_POSITION_BITS = 33


def with_dense_key(
    df: DataFrame, key: str, order_by: Sequence[str], start: int = 1, row_count: int = 0
) -> DataFrame:
    """Prepend a `key` column that numbers the rows from `start`, ascending by `order_by`, nulls first.

    Equivalent to `row_number() OVER (ORDER BY ...)`, which would sort all rows in one task. Instead, the rows are
    range-partitioned once and counted per partition; the key is a row's position in its sorted partition plus the row
    count of all preceding partitions. Nothing is written, so each use of the result sorts the partitions again.

    Rows that tie on `order_by` get consecutive keys in arbitrary order, so order by every column if keys must not
    depend on the input order. `df` must be deterministic across task retries.

    Uses the configured number of shuffle partitions, or more if the expected `row_count` requires it.
    """
    num_partitions = num_partitions_for(row_count)
    partition_args = (
        [num_partitions]
        if num_partitions
        > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else []
    )
    # A large group of ties would skew a single partition, so ties are salted with their source partition ID.
    # Unlike a random salt, this is deterministic across task retries.
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *partition_args, *order_by, "_origin"
    )
    partitioned = with_fixed_partitions(partitioned.drop("_origin"))
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    row_number = _partition_row_offset(partitioned) + position + start
    return partitioned.sortWithinPartitions(*order_by).select(
        row_number.alias(key), *df.columns
    )


def _partition_row_offset(df: DataFrame) -> Column:
    """Return the row count of all preceding partitions. Only one count per partition is collected to the driver."""
    partition_sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
    offsets, running_total = [], 0
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{running_total}L")
        running_total += partition_sizes.get(partition_id, 0)
    return F.get(F.expr(f"array({', '.join(offsets)})"), F.spark_partition_id())


def with_lag(
    df: DataFrame,
    column: str,
    output_column: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add `output_column` with the previous row's `column` within each group, or null for a group's first row.

    Equivalent to `lag`, but uses a self-join on row number, so a large group is not sorted in one task.
    """
    numbered = materialize(with_dense_key(df, "_row", [*group_by, *order_by]))
    previous = numbered.select(
        (F.col("_row") + 1).alias("_row"),
        F.struct(*group_by).alias("_group"),
        F.col(column).alias(output_column),
    )
    is_same_group = F.col("_group") == F.struct(*group_by)
    return numbered.join(previous, "_row", "left").select(
        *df.columns, F.when(is_same_group, F.col(output_column)).alias(output_column)
    )
