"""Row and text keys, and salted joins that add group aggregates to rows without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One salt per bit of a long, which each group uses as a bitmask of its salts.
_NUM_SALTS = 64


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 as a fingerprint. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def document_key() -> Column:
    """Return a key that distinguishes documents with null or duplicate ids. Never null, so needs no null-safe join."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other input columns cannot collide with intermediate ones."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def source_partition_id() -> Column:
    """Return the row's input partition id, which distributes fully identical rows and is stable across retries.

    Two scans of a table may be partitioned differently, so use it in one scan only, or materialize the result first.
    """
    return F.spark_partition_id()


def with_salt(df: DataFrame, *salt_by: str | Column) -> DataFrame:
    """Add a `salt` column by hashing the `salt_by` columns, which should vary within a group."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_by), F.lit(_NUM_SALTS)).cast("int")
    )


def collect_salts() -> Column:
    """Aggregate a group's salts into the bitmask `salts`."""
    return F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")


def join_salted(
    salted_df: DataFrame, groups: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join salted rows to their group's row, which is replicated only for the `salts` in use to limit fan-out."""
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.bit_get("salts", salt) == 1,
    )
    return salted_df.join(
        groups.withColumn("salt", F.explode(salts)).drop("salts"), [*join_keys, "salt"]
    ).drop("salt")


def with_group_aggregates(
    df: DataFrame, key_col: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add aggregates like a window partitioned by `key_col`, using salting to spread hot keys across tasks."""
    df = with_salt(df, salt_by)
    groups = df.groupBy(key_col).agg(
        collect_salts(),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return join_salted(df, groups, [key_col])
