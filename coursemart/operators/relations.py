"""Key-based operators for finding duplicate keys, orphan keys and the latest rows.

Each aggregates to one row per key before joining, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.functions.text import any_null
from coursemart.operators.staging import materialize

# The Bloom filter uses one 64-bit word per key, up to 8 MB. More keys only raise the false positive rate.
MAX_FILTER_WORDS = 1 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `row_count` for each value of `key`, including null."""
    return rows.groupBy(*key).agg(F.expr("count(*) AS row_count"))


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of `key` with their `row_count`. Nulls compare as equal."""
    return count_rows_per_key(rows, key).filter("row_count > 1")


def find_orphan_keys(
    child: DataFrame, key: Sequence[str], parent: DataFrame
) -> DataFrame:
    """Return the values of `key` missing from `parent`, with their `row_count` in `child`. Nulls never match."""
    return count_rows_per_key(child, key).join(
        parent.select(*key).distinct(), list(key), "left_anti"
    )


def with_orphan_flag(
    rows: DataFrame, key: Sequence[str], parent: DataFrame, flag: str
) -> DataFrame:
    """Add `flag`, true where `key` is missing from `parent`. Nulls never match; duplicate parents cause no fan-out."""
    return _with_flag(
        rows, key, parent.select(*key).distinct(), flag, "_listed IS NULL"
    )


def with_rare_orphan_flag(
    rows: DataFrame, key: Sequence[str], parent: DataFrame, flag: str
) -> DataFrame:
    """Like `with_orphan_flag`, for a parent that grows with `rows`, where a direct join would shuffle every row.

    Joins to the orphan keys instead. There are usually few, and materializing them gives Spark the size
    statistics to choose a join strategy.
    """
    orphans = materialize(find_orphan_keys(rows, key, parent).select(*key))
    return _with_flag(
        rows, key, orphans, flag, f"_listed IS NOT NULL OR {any_null(key)}"
    )


def may_be_orphan(rows: DataFrame, key: Sequence[str], parent: DataFrame) -> Column:
    """Return a non-null predicate matching all `rows` whose `key` is not in `parent`, with few false positives.

    It probes a Bloom filter of the orphan keys, so rows it rules out need no join, regardless of broadcast limits.
    Matching rows still need an exact check.
    """
    orphans = materialize(find_orphan_keys(rows, key, parent).select(*key))
    num_words = min(orphans.count() + 1, MAX_FILTER_WORDS)
    bit_positions = [
        F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(64 * num_words)).cast("int")
        for seed in range(3)
    ]
    set_bits = orphans.select(F.explode(F.array(*bit_positions)).alias("slot"))
    bitmasks = set_bits.selectExpr(
        "slot DIV 64 AS word", "shiftleft(1L, slot % 64) AS bits"
    )
    zero_words = rows.sparkSession.range(num_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = (
        bitmasks.unionByName(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bloom_filter = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return reduce(
        and_,
        [
            F.getbit(F.get(bloom_filter, F.shiftright(pos, 6)), pos % 64) == 1
            for pos in bit_positions
        ],
    )


def _with_flag(
    rows: DataFrame, key: Sequence[str], lookup: DataFrame, flag: str, condition: str
) -> DataFrame:
    joined = rows.join(lookup.withColumn("_listed", F.lit(True)), list(key), "left")
    return joined.select(*rows.columns, F.expr(condition).alias(flag))


def left_join_salting_nulls(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join on `key`, salting rows with a null key column so that these unmatched rows don't skew one task.

    The salt is a hash of all columns, so select only the required columns first.
    """

    def with_salt(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_scatter", F.when(F.expr(any_null(key)), F.hash(*df.columns)).otherwise(0)
        )

    return (
        with_salt(rows)
        .join(with_salt(lookup), [*key, "_scatter"], "left")
        .drop("_scatter")
    )


def hint_small_table(df: DataFrame) -> DataFrame:
    """Avoid a sort-merge join against a small table of bounded size.

    Spark broadcasts such a table automatically. If broadcast joins are disabled, hint a shuffle hash join instead.
    """
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return df if broadcast_enabled else df.hint("shuffle_hash")


def join_totals(rows: DataFrame, key: Sequence[str], *totals: DataFrame) -> DataFrame:
    """Left join `rows` to `totals`, each of which has one row per value of `key`. Unmatched rows get nulls.

    Adaptive query execution can split a hot key of `rows` only if the join has its own shuffle on both sides. The
    totals are therefore combined first and joined once, on a struct of the key instead of their partitioning columns.
    """
    combined = reduce(
        lambda left, right: left.join(right, list(key), "full"), totals
    ).dropna(subset=list(key))
    keyed_totals = combined.withColumn("_key", F.struct(*key)).drop(*key)
    return rows.join(keyed_totals, F.struct(*key) == F.col("_key"), "left").drop("_key")


def get_latest_rows(rows: DataFrame, key: Sequence[str], time_column: str) -> DataFrame:
    """Return the rows with the latest `time_column` per `key`, including ties. These columns must not be null.

    Only keys with multiple distinct timestamps are joined back. There are usually few, so `rows` is not shuffled.
    """
    time_ranges = rows.groupBy(*key).agg(
        F.min(time_column).alias("_oldest"), F.max(time_column).alias("_newest")
    )
    updated_keys = materialize(time_ranges.filter("_oldest < _newest").drop("_oldest"))
    joined = rows.join(updated_keys, list(key), "left")
    return joined.filter(f"_newest IS NULL OR {time_column} = _newest").select(
        *rows.columns
    )


def skew_safe_sort(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort like `orderBy`, but break ties by source partition ID so that a large group of ties does not cause skew."""
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
