"""Connected components by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.llm.groups import with_group_aggregates
from coursemart.llm.scratch import Stage

# Approximate maximum number of edges that a task buffers for one union-find pass.
LINKS_IN_MEMORY = 1 << 20


def _union_find(edges: pa.Table) -> pa.RecordBatch:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its component."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    left, right = node_indices.reshape(2, -1)
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[children], "root": nodes[roots[children]]})


def _union_find_per_partition(edges_df: DataFrame) -> DataFrame:
    max_buffered_edges = LINKS_IN_MEMORY

    def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches: list[pa.RecordBatch] = []
        for batch in batches:
            buffered_batches.append(batch)
            if sum(map(len, buffered_batches)) >= max_buffered_edges:
                forest = _union_find(pa.Table.from_batches(buffered_batches))
                # Carry over the last node, since its edges may continue in the next batch.
                is_last_node = pc.equal(forest["node"], batch["node"][-1])
                yield forest.filter(pc.invert(is_last_node))
                buffered_batches = [forest.filter(is_last_node).cast(batch.schema)]
        if buffered_batches:
            yield _union_find(pa.Table.from_batches(buffered_batches))

    return edges_df.mapInArrow(merge_edges, "node long, root long")


def _has_converged(forest_df: DataFrame) -> bool:
    """Check whether every node has exactly one root and no root is itself a child."""
    endpoints_df = forest_df.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_child = 1 AND links > 1").count() == 0


def _large_star(forest_df: DataFrame) -> DataFrame:
    """Reattach each node's children to the minimum of the node and its neighbours, which halves path lengths."""
    bidirectional_edges_df = forest_df.union(forest_df.select("root", "node"))
    children_df = with_group_aggregates(
        bidirectional_edges_df, "root", "node", least=F.min("node")
    ).filter("node > root")
    return children_df.select("node", F.least("least", "root").alias("root"))


def connected_components(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Edges are two columns of non-null longs.

    Root nodes have no row of their own. Each task first runs union-find locally, which reduces a hot node to one edge
    per task. Each iteration then repartitions by node, reruns union-find and shortens the remaining paths with a
    large-star step (Kiveris et al., 2014). The iteration count is roughly logarithmic in the longest path length.
    """
    edges_df = _union_find_per_partition(edges_df.toDF("node", "root"))
    while True:
        forest_df = stage(
            _union_find_per_partition(
                edges_df.repartition("node").sortWithinPartitions("node")
            )
        )
        if _has_converged(forest_df):
            return forest_df
        edges_df = _large_star(forest_df)


def with_root(df: DataFrame, forest_df: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`."""
    return df.join(forest_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
