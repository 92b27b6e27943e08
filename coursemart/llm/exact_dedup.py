"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

A text's hash prefix selects a directory slot, which points to a bucket. While a bucket exceeds the size limit, the
directory doubles and that bucket splits. Each bucket, and therefore each hash range, is handled by one task, which
chains texts with the same hash, resolves collisions by comparing bytes, and writes the bucket's file.

Splitting cannot separate duplicates of one text. When they exceed a page, they are distributed over overflow pages
that are processed independently, and only one entry per page has to be merged with the others.
"""

from __future__ import annotations

import string
from collections.abc import Set
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemart.llm.arrays import ROW_BYTES
from coursemart.llm.groups import select_id_and_text, source_partition_id
from coursemart.operators.staging import materialize
from coursemart.sources.files import Location, temporary_folder

BUCKET_BYTES = 16 << 20
# The directory and the list of overflowing hashes are broadcast. Each has at most 2 ** MAX_DEPTH rows of two numbers.
MAX_DEPTH = 20
_PAGES_PER_BUCKET = 16
_ROOT_BUCKET = 1


def normalise_text(text: Column) -> Column:
    """Lowercase A-Z and return the text as UTF-8 bytes. Null is treated as empty."""
    text = F.coalesce(text, F.lit(""))
    # For ASCII text, `lower` is equivalent to `translate` and much faster.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text))
    return lowered.otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    ).cast("binary")


def build_hash_directory(overfull_buckets: Set[int]) -> list[int]:
    """Split all overfull buckets and return each slot's bucket id: a 1 bit followed by the bucket's hash prefix."""
    directory = [_ROOT_BUCKET]
    while not overfull_buckets.isdisjoint(directory):
        directory = [
            2 * bucket + bit if bucket in overfull_buckets else bucket
            for bucket in directory
            for bit in (0, 1)
        ]
    return directory


def _hash_prefix(depth: Column) -> Column:
    return F.call_function(
        "shiftright", F.shiftrightunsigned("hash", 64 - MAX_DEPTH), MAX_DEPTH - depth
    )


def _find_overfull_buckets(hash_sizes: DataFrame, bucket_bytes: int) -> set[int]:
    """Return the buckets at any depth that exceed `bucket_bytes`. One oversized text alone does not trigger a split."""
    leaf_sizes = hash_sizes.groupBy(
        F.shiftleft(_hash_prefix(F.lit(MAX_DEPTH)), 64 - MAX_DEPTH).alias("hash")
    )
    leaf_sizes = leaf_sizes.agg(
        F.sum(F.least("largest", F.lit(bucket_bytes))).alias("bytes")
    )
    sizes_by_depth = leaf_sizes.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH - 1)))
    )
    buckets = sizes_by_depth.groupBy(
        (F.expr("shiftleft(1L, depth)") + _hash_prefix(F.col("depth"))).alias("bucket")
    )
    overfull_buckets = buckets.agg(F.sum("bytes").alias("bytes")).filter(
        F.col("bytes") > bucket_bytes
    )
    return {row.bucket for row in overfull_buckets.collect()}


def _find_overflowing_hashes(hash_sizes: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return `hash` and `n_pages` where duplicates exceed a page. The page size caps this at 2 ** MAX_DEPTH rows."""
    total_bytes = hash_sizes.agg(F.sum("bytes")).first()[0] or 0
    page_bytes = max(bucket_bytes // _PAGES_PER_BUCKET, (total_bytes >> MAX_DEPTH) + 1)
    hot_hashes = hash_sizes.filter(
        F.col("bytes") > F.greatest("largest", F.lit(page_bytes))
    )
    return hot_hashes.select(
        "hash", F.ceil(F.col("bytes") / page_bytes).alias("n_pages")
    )


@dataclass(frozen=True)
class TextIndex:
    """A materialized index: `directory` maps each `slot` to a `bucket`, and `entries` has one row per text and page.

    An entry holds the text's `hash`, its position in the collision chain (`link`), its normalised bytes (`key`), their
    `text_sha256`, the page's `rows` in descending id order, and whether the hash `overflows` onto other pages.
    """

    directory: DataFrame
    entries: DataFrame

    @staticmethod
    def build(
        docs: DataFrame,
        index_dir: Location,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = 64,
    ) -> TextIndex:
        """Index all documents in a new `index_dir`. Fewer `hash_bits` give longer chains but the same results."""
        spark = docs.sparkSession
        keyed_docs = select_id_and_text(docs).select(
            "doc_id", normalise_text(F.col("text")).alias("key")
        )
        keyed_docs = keyed_docs.withColumn(
            "hash", F.shiftleft(F.xxhash64("key"), 64 - hash_bits)
        )
        row_size = F.length("key") + ROW_BYTES
        hash_sizes = keyed_docs.groupBy("hash").agg(
            F.sum(row_size).alias("bytes"), F.max(row_size).alias("largest")
        )
        hash_sizes = materialize(hash_sizes, index_dir / "loads")

        slots = build_hash_directory(_find_overfull_buckets(hash_sizes, bucket_bytes))
        directory = spark.range(0, 1, 1, 1).select(
            F.posexplode(F.split(F.lit(",".join(map(str, slots))), ","))
        )
        directory = materialize(
            directory.selectExpr("bigint(pos) AS slot", "int(col) AS bucket"),
            index_dir / "directory",
        )

        bucketed_docs = (
            keyed_docs.withColumn(
                "slot", _hash_prefix(F.lit(len(slots).bit_length() - 1))
            )
            .join(F.broadcast(directory), "slot", "left")
            .join(
                F.broadcast(_find_overflowing_hashes(hash_sizes, bucket_bytes)),
                "hash",
                "left",
            )
            .withColumn(
                "page",
                F.coalesce(
                    F.pmod(F.xxhash64("doc_id", source_partition_id()), "n_pages") + 1,
                    F.lit(0),
                ),
            )
        )
        entries = (
            bucketed_docs.repartition("bucket", "page")
            .groupBy("bucket", "page", "hash", "key")
            .agg(
                F.sort_array(F.collect_list(F.struct("doc_id")), asc=False).alias(
                    "rows"
                )
            )
            .withColumn(
                "link",
                F.row_number().over(
                    Window.partitionBy("bucket", "page", "hash").orderBy("key")
                ),
            )
            .withColumns(
                {"text_sha256": F.sha2("key", 256), "overflows": F.col("page") > 0}
            )
        )
        path = str(index_dir / "buckets")
        entries.write.partitionBy("bucket").parquet(path)
        return TextIndex(directory, spark.read.schema(entries.schema).parquet(path))

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each indexed row."""
        canonical_doc = F.struct(F.col("rows")[0]["doc_id"].alias("doc_id"), "page")
        pages = self.entries.withColumns(
            {"keeper": canonical_doc, "group_size": F.size("rows")}
        )
        overflow_pages = pages.filter("overflows")
        totals = overflow_pages.groupBy("hash", "key").agg(
            F.max("keeper").alias("keeper"),
            F.sum("group_size").alias("group_size"),
            F.collect_list("page").alias("pages"),
        )
        totals = totals.withColumn("page", F.explode("pages"))
        overflow_pages = overflow_pages.drop("keeper", "group_size").join(
            totals, ["hash", "key", "page"]
        )
        columns = ("rows", "page", "keeper", "group_size", "text_sha256")
        texts = (
            pages.filter("NOT overflows")
            .select(*columns)
            .union(overflow_pages.select(*columns))
        )
        return texts.select("*", F.posexplode("rows").alias("place", "row")).selectExpr(
            "row.doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "place = 0 AND page = keeper.page AS kept",
            "text_sha256",
        )


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, hash_bits: int = 64
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the normalised text) for each row.

    Texts of any length are duplicates if they are identical after lowercasing A-Z; null is treated as empty. Exactly
    one row per group is kept, even if ids are duplicated: the one with the largest id, with nulls ranked last.
    Other columns are ignored, and an empty table gives an empty result.
    """
    with temporary_folder(docs.sparkSession, "text-index") as index_dir:
        return materialize(
            TextIndex.build(docs, index_dir, bucket_bytes, hash_bits).groups()
        )
