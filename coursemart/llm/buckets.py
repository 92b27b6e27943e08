"""Verify candidate pairs and find their connected components without enumerating all pairs in a bucket.

A bucket is a set of nodes that share a signature. It can hold millions of near-duplicates, so there are two passes:

1. Every member is verified against its bucket's leader, which connects most of a duplicate cluster.
2. Members outside the bucket's largest component are compared with the rest of the bucket in a tiled join. A parity
   sketch with no false negatives prunes these candidate pairs during the join, before verification.

A pair is skipped only if it is already connected or provably below the threshold, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.llm.arrays import GOLDEN_RATIO_64
from coursemart.llm.components import connected_components, with_root
from coursemart.llm.groups import join_salted, with_salt, collect_salts
from coursemart.llm.scratch import Stage

TILE_SIDE = 2048
_SKETCH_BITS = 10
_SKETCH_LONGS = (1 << _SKETCH_BITS) // 64


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as the fraction `above / below` so rounding can't drop boundary pairs."""

    above: int
    below: int

    @staticmethod
    def of(similarity: float) -> JaccardThreshold:
        if not 0.001 <= similarity <= 1:
            raise ValueError(
                f"A similarity must lie between 0.001 and 1, not at {similarity}"
            )
        return JaccardThreshold(
            *Fraction(similarity).limit_denominator(1000).as_integer_ratio()
        )

    def least_overlap(self, size):
        """Return the minimum overlap that a set of this size needs with another set to meet the threshold."""
        return -(-size * self.above // self.below)

    def met(self, overlap, total_size):
        """Check whether two sets whose sizes sum to `total_size` meet the threshold. Accepts numbers or Columns."""
        return overlap * (self.above + self.below) >= total_size * self.above


@dataclass(frozen=True)
class SetSimilarityJoin:
    """A Jaccard similarity self-join over bucketed sets.

    `sets` has one row per `node`, with `content`, which `elements_of` converts to sorted distinct 64-bit values, and
    `n_private`, the number of additional elements known to be unique to that set.

    The methods take bucket entries: rows of `bucket`, `node` and `appeal`, the priority for leader selection.
    Entries may also have their set's `size` and a `reach`, the maximum overlap that this bucket needs to detect.
    """

    sets: DataFrame
    elements_of: Callable[[object], np.ndarray]
    threshold: JaccardThreshold
    stage: Stage

    def components(self, entries_df: DataFrame) -> DataFrame:
        """Return the connected components of similar pairs within buckets as `node` and `root`. Roots have no row."""
        entry = F.struct(
            "appeal",
            *(name for name in entries_df.columns if name not in ("appeal", "bucket")),
        )
        salted_df = with_salt(entries_df, "node")
        aggregations = [
            collect_salts(),
            F.count("*").alias("members"),
            F.max(entry).alias("leader"),
        ]
        if "reach" in entries_df.columns:
            aggregations.append(
                F.expr("struct(min(size) AS size, max(reach) AS reach) AS easiest")
            )
        buckets_df = (
            salted_df.groupBy("bucket").agg(*aggregations).filter("members > 1")
        )
        non_leaders_df = join_salted(salted_df, buckets_df, ["bucket"]).filter(
            "node != leader.node"
        )
        # Texts that share only boilerplate miss the threshold even in the best case, so prune them before pairing.
        non_leaders_df = self.stage(
            non_leaders_df.filter(
                self._within_reach(entries_df, entry, F.col("easiest"))
            )
        )
        leader_pairs_df = non_leaders_df.filter(
            self._within_reach(entries_df, entry, F.col("leader"))
        ).select("node", "leader.node")
        forest_df = connected_components(
            self.stage(self._verified(leader_pairs_df)), self.stage
        )
        remaining_df = with_root(
            non_leaders_df.filter("members > 2").select(*entries_df.columns), forest_df
        )
        cross_component_edges_df = self.stage(
            self._verified(self._pairs_across_roots(remaining_df))
        )
        return connected_components(
            forest_df.union(cross_component_edges_df), self.stage
        )

    def links(self, entries_df: DataFrame) -> DataFrame:
        """Return the distinct similar pairs within buckets as `node` and `other`, where `other` is the smaller id."""
        return self._verified(
            self._pairs_across_roots(entries_df.withColumn("root", F.col("node")))
        )

    def _within_reach(
        self, entries_df: DataFrame, left: Column, right: Column
    ) -> Column:
        if "reach" not in entries_df.columns:
            return F.lit(True)
        return self.threshold.met(
            F.least(left["reach"], right["reach"]), left["size"] + right["size"]
        )

    def _pairs_across_roots(self, entries_df: DataFrame) -> DataFrame:
        salted_df = with_salt(entries_df, "node")
        component_sizes_df = salted_df.groupBy("bucket", "root").agg(
            collect_salts(), F.count("*").alias("members")
        )
        buckets_df = component_sizes_df.groupBy("bucket").agg(
            F.bit_or("salts").alias("salts"),
            F.max(F.struct("members", "root"))["root"].alias("largest"),
            F.ceil((F.sum("members") - F.max("members")) / TILE_SIDE).alias("n_rows"),
            F.ceil(F.sum("members") / TILE_SIDE).alias("n_columns"),
        )
        candidates_df = self.stage(
            join_salted(salted_df, buckets_df.filter("n_rows > 0"), ["bucket"])
        )
        candidates_df = self.stage(
            candidates_df.join(
                self._sketches(candidates_df.select("node").distinct()), "node"
            )
        )

        def assign_tiles(
            df: DataFrame, hash_axis: str, replicated_axis: str, alias: str
        ) -> DataFrame:
            return df.select(
                "bucket",
                F.pmod(F.xxhash64("node"), f"n_{hash_axis}s").alias(hash_axis),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"n_{replicated_axis}s") - 1)
                ).alias(replicated_axis),
                F.struct(*df.columns).alias(alias),
            )

        small_components_df = assign_tiles(
            candidates_df.filter("root != largest"), "row", "column", "left"
        )
        pairs_df = small_components_df.join(
            assign_tiles(candidates_df, "column", "row", "right"),
            ["bucket", "row", "column"],
        )
        left, right = F.col("left"), F.col("right")
        is_canonical_pair = (right["root"] == right["largest"]) | (
            left["root"] < right["root"]
        )
        hamming_distance = sum(
            F.bit_count(left["sketch"][i].bitwiseXOR(right["sketch"][i]))
            for i in range(_SKETCH_LONGS)
        )
        max_overlap = F.shiftright(
            left["n_sketched"] + right["n_sketched"] - hamming_distance, 1
        )
        passes_sketch_filter = self.threshold.met(
            max_overlap, left["n_elements"] + right["n_elements"]
        )
        return pairs_df.filter(
            is_canonical_pair
            & self._within_reach(entries_df, left, right)
            & passes_sketch_filter
        ).select("left.node", "right.node")

    def _sketches(self, nodes_df: DataFrame) -> DataFrame:
        """Build parity sketches. Each element flips one bit, so Hamming distance <= symmetric difference size."""
        extract_elements = self.elements_of

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = np.zeros(len(batch), np.int64)
                sketches = []
                for row_index, content in enumerate(batch["content"]):
                    bit_positions = (
                        (extract_elements(content.as_py()) * GOLDEN_RATIO_64)
                        >> (64 - _SKETCH_BITS)
                    ).view(np.int64)
                    sketches.append(
                        np.packbits(
                            np.bincount(bit_positions, minlength=1 << _SKETCH_BITS) & 1
                        ).view(np.int64)
                    )
                    sizes[row_index] = len(bit_positions)
                columns = [
                    batch["node"],
                    sizes,
                    sizes + batch["n_private"].to_numpy(),
                    pa.array(sketches),
                ]
                yield pa.record_batch(
                    columns, ["node", "n_sketched", "n_elements", "sketch"]
                )

        selected_sets_df = self.sets.join(nodes_df, "node", "left_semi")
        return selected_sets_df.mapInArrow(
            compute_sketches,
            "node long, n_sketched long, n_elements long, sketch array<long>",
        )

    def _verified(self, pairs_df: DataFrame) -> DataFrame:
        """Return the distinct pairs that meet the threshold. AQE handles the join skew from hot leader keys."""
        extract_elements = self.elements_of
        threshold = self.threshold

        def is_similar(
            content: pa.Scalar, other_content: pa.Scalar, n_private: int
        ) -> bool:
            elements = np.concatenate(
                [
                    extract_elements(content.as_py()),
                    extract_elements(other_content.as_py()),
                ]
            )
            elements.sort()
            return threshold.met(
                np.count_nonzero(elements[1:] == elements[:-1]),
                len(elements) + n_private,
            )

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_private = (
                    batch["n_private"].to_numpy() + batch["other_n_private"].to_numpy()
                )
                match_flags = map(
                    is_similar,
                    batch["content"],
                    batch["other_content"],
                    n_private.tolist(),
                )
                yield batch.select(["node", "other"]).filter(
                    np.fromiter(match_flags, bool)
                )

        pairs_df = (
            pairs_df.toDF("a", "b")
            .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
            .distinct()
        )
        other_sets_df = self.sets.selectExpr(
            "node AS other", "content AS other_content", "n_private AS other_n_private"
        )
        return (
            pairs_df.join(self.sets, "node")
            .join(other_sets_df, "other")
            .mapInArrow(verify_pairs, "node long, other long")
        )
