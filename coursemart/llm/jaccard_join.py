"""Exact similarity join on word shingles, using prefix filtering with token combinations (after Wang et al., 2016).

Each token is a shingle. Tokens are ordered and assigned to classes by document frequency over distinct texts.
Similar sets must share tokens early in that order, so only a prefix of each set is indexed: rare tokens individually,
and class-k tokens in k-combinations, which are far more selective. This can miss k - 1 shared tokens, so the prefix
is extended by the same amount. Candidate pairs that share a signature are verified on their full token sets.

A document's set holds the 64-bit hashes of its distinct shingles after lowercasing A-Z. A text shorter than the shingle
size forms a single shingle. A null or blank text has an empty set and matches nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.llm import tally
from coursemart.llm.arrays import (
    TokenizedTexts,
    counts_to_offsets,
    mix64,
    find_run_offsets,
    sum_runs,
    stable_argsort,
    slice_texts,
    window_hashes,
)
from coursemart.llm.buckets import SetSimilarityJoin, JaccardThreshold
from coursemart.llm.components import with_root
from coursemart.llm.groups import (
    text_digest,
    select_id_and_text,
    join_salted,
    source_partition_id,
    with_salt,
    collect_salts,
    with_group_aggregates,
)
from coursemart.llm.scratch import Stage, release_shuffles, staging
from coursemart.llm.tally import CountTable, SortedKeys, unpack_totals
from coursemart.operators.staging import materialize

# Tokens with a document frequency up to 16 are indexed individually, up to 16,384 in pairs, and otherwise in triples.
CLASS_LIMITS = (16, 16_384)

_BYTES_PER_WORD = 6
# Hash collisions in the count table inflate token frequencies, which costs time but never loses a match.
_SPARE_BITS = 10
_SETS_SCHEMA = """
    digest binary, size long, n_private long, appeal double, content binary, buckets array<long>, reach array<long>
"""


def shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with the per-text offsets."""
    sets, sizes = [], []
    for batch_slice in slice_texts(texts):
        words = TokenizedTexts.of(texts[batch_slice], lower=True)
        text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
        # Zero-pad each text so that short texts still fill one window.
        positions = np.arange(len(text_indices)) + text_indices * shingle_words
        padded = np.zeros(
            len(text_indices) + len(words.counts) * shingle_words, np.uint64
        )
        padded[positions] = words.hashes()
        n_windows = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts = words.leading(n_windows)
        tokens = mix64(window_hashes(padded, shingle_words)[positions[starts]])
        order, sorted_tokens = stable_argsort(tokens)
        is_first = np.zeros(len(tokens), bool)
        is_first[
            order[find_run_offsets(sorted_tokens, text_indices[starts][order])[:-1]]
        ] = True
        sets.append(tokens[is_first])
        sizes.append(sum_runs(is_first, counts_to_offsets(n_windows)))
    return np.concatenate(sets), counts_to_offsets(np.concatenate(sizes))


def prefix_signatures(
    tokens: list[int], classes: list[int], size: int, threshold: JaccardThreshold
) -> dict[int, int]:
    """Compute the signatures of a set of `size` tokens. `tokens` lists those shared with other sets, rarest first.

    Each signature maps to an upper bound on the overlap with any set for which it is the first shared signature.

    Each class is hash-partitioned into groups, and tokens combine only within a group. Larger sets use more groups,
    which keeps the signature count proportional to set size, but few enough that no similar set is missed. A pair is
    matched using the smaller set's grouping, so signatures are generated for every power-of-two size range that a
    matching set could fall in.
    """
    min_overlap = threshold.least_overlap(size)
    signatures: dict[int, int] = {}
    for level in range(min_overlap.bit_length() - 1, size.bit_length()):
        for signature, max_overlap in _iter_prefix_combinations(
            tokens, classes, min_overlap, threshold.least_overlap(1 << level)
        ):
            signatures[signature] = max(max_overlap, signatures.get(signature, 0))
    return signatures


def _iter_prefix_combinations(
    tokens: list[int], classes: list[int], min_overlap: int, guaranteed_overlap: int
) -> Iterator[tuple[int, int]]:
    max_overlap = len(tokens)
    groups = defaultdict(list)
    for token, k in zip(tokens, classes, strict=True):
        if max_overlap < min_overlap:
            return
        # Each group can miss k - 1 shared tokens; the total over all classes is at most half the guaranteed overlap.
        n_groups = guaranteed_overlap // (2 * k * (k - 1) ** 2) if k > 1 else 0
        group_tokens = groups[k, token % n_groups] if n_groups else []
        token_combinations = list(combinations(group_tokens, k - 1 if n_groups else 0))
        for other_tokens in token_combinations:
            yield (token + sum(other_tokens)) % (1 << 63), max_overlap
        # A set that matches none of the signatures so far must be missing one more of this set's tokens.
        max_overlap -= bool(token_combinations)
        group_tokens.append(token)


@dataclass(frozen=True)
class _Indexer:
    table: CountTable
    shingle_words: int
    threshold: JaccardThreshold
    class_limits: tuple[int, ...]

    def requests(self, block: pa.Table) -> pa.Table:
        tokens, _ = shingle_sets(block["text"], self.shingle_words)
        return self.table.requests(block, SortedKeys.of(self.table.keys_of(tokens)))

    def sets(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Return one row per text. Texts with too many unshared tokens to match get null content and signatures."""
        tokens, offsets = shingle_sets(block["text"], self.shingle_words)
        frequencies = SortedKeys.of(self.table.keys_of(tokens)).per_occurrence(
            unpack_totals(responses)
        )
        sizes = np.diff(offsets)
        n_shared = sum_runs(frequencies > 1, offsets)
        centrality, content, buckets, max_overlaps = (
            [None] * len(block) for _ in range(4)
        )
        for row in np.flatnonzero(
            (sizes > 0) & (n_shared >= self.threshold.least_overlap(sizes))
        ):
            shared = offsets[row] + np.flatnonzero(
                frequencies[offsets[row] : offsets[row + 1]] > 1
            )
            shared = shared[np.argsort(tokens[shared])]
            ranked = shared[np.argsort(frequencies[shared], kind="stable")]
            classes = np.searchsorted(self.class_limits, frequencies[ranked]) + 1
            signatures = prefix_signatures(
                tokens[ranked].tolist(),
                classes.tolist(),
                int(sizes[row]),
                self.threshold,
            )
            buckets[row], max_overlaps[row] = list(signatures), list(
                signatures.values()
            )
            content[row] = tokens[shared].tobytes()
            # The text with the most frequent tokens is most likely the original in a cluster of near-duplicates.
            centrality[row] = np.log(frequencies[shared]).sum() / sizes[row]
        return pa.table(
            {
                "digest": block["digest"],
                "size": sizes,
                "n_private": sizes - n_shared,
                "appeal": pa.array(centrality, pa.float64()),
                "content": pa.array(content, pa.binary()),
                "buckets": pa.array(buckets, pa.list_(pa.int64())),
                "reach": pa.array(max_overlaps, pa.list_(pa.int64())),
            }
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `similarity`.

    Texts are never truncated. Every input row produces an output row: identical rows are duplicates of each other,
    rows that share an id are separate documents, and a null id stays null and is never a group's minimum.
    Other columns are ignored, and an empty table gives an empty result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    class_limits: tuple[int, ...] = CLASS_LIMITS

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id`, `component_size`, `digest` and `leads` for each document.

        Each connected component is identified by its smallest id. `digest` is the text's fingerprint, and `leads`
        flags the component's canonical document: the one with the smallest id, with ties broken by smallest digest.
        """
        with staging(docs.sparkSession, "jaccard") as stage:
            members, texts, similarity_join, entries = self._index(
                select_id_and_text(docs), stage
            )
            texts = stage(with_root(texts, similarity_join.components(entries)))
            texts = with_group_aggregates(
                texts, "root", "node", leader=F.min("first"), total=F.sum("copies")
            )
            is_empty = F.col("size") == 0
            labelled = join_salted(
                members, texts.withColumnRenamed("member_salts", "salts"), ["digest"]
            ).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.when(is_empty, F.col("doc_id"))
                .otherwise(F.col("leader.doc_id"))
                .alias("component_id"),
                F.when(is_empty, 1).otherwise(F.col("total")).alias("component_size"),
                "digest",
                (is_empty | (_canonical_sort_key() == F.col("leader"))).alias("leads"),
            )
            return materialize(labelled)

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all edges between distinct texts and the document-to-text mapping. A text takes its smallest doc id.

        Edges have `text_id` and `other_text_id`; the mapping has `doc_id` and `text_id`. Large near-duplicate clusters
        produce many edges, most of which `components` avoids computing.
        """
        with staging(docs.sparkSession, "jaccard") as stage:
            members, texts, similarity_join, entries = self._index(
                select_id_and_text(docs), stage
            )
            texts = stage(
                texts.selectExpr(
                    "digest", "node", "member_salts AS salts", "first.doc_id AS text_id"
                )
            )
            edges = similarity_join.links(entries).join(texts, "node")
            edges = edges.join(
                texts.selectExpr("node AS other", "text_id AS other_text_id"), "other"
            )
            membership = join_salted(members, texts, ["digest"]).select(
                "doc_id", "text_id"
            )
            return materialize(edges.select("text_id", "other_text_id")), materialize(
                membership
            )

    def _index(
        self, docs: DataFrame, stage: Stage
    ) -> tuple[DataFrame, DataFrame, SetSimilarityJoin, DataFrame]:
        """Return the document digests, distinct texts, similarity join over their sets, and signature entries."""
        threshold = JaccardThreshold.of(self.similarity)
        docs = docs.withColumn("digest", text_digest(F.col("text")))
        members = stage(
            with_salt(docs.select("doc_id", "digest"), "doc_id", source_partition_id())
        )
        n_bytes = tally.corpus_bytes(docs)
        count_table = CountTable.sized_for(n_bytes / _BYTES_PER_WORD, _SPARE_BITS)
        indexer = _Indexer(
            count_table, self.shingle_words, threshold, self.class_limits
        )
        blocks = tally.partition_distinct_texts(docs.select("digest", "text"), n_bytes)
        sets = tally.map_blocks_with_responses(
            blocks,
            count_table.answers(tally.ask(blocks, indexer.requests)),
            indexer.sets,
            _SETS_SCHEMA,
        )
        sets = stage(sets.withColumn("node", F.monotonically_increasing_id()))
        release_shuffles(docs.sparkSession)

        candidates = sets.filter("appeal IS NOT NULL")
        signatures = F.inline(F.arrays_zip("buckets", "reach")).alias("bucket", "reach")
        contents = candidates.select("node", "content", "n_private")
        similarity_join = SetSimilarityJoin(
            contents,
            lambda content: np.frombuffer(content, np.uint64),
            threshold,
            stage,
        )
        duplicate_groups = members.groupBy("digest").agg(
            collect_salts().alias("member_salts"),
            F.min(_canonical_sort_key()).alias("first"),
            F.count("*").alias("copies"),
        )
        texts = duplicate_groups.join(sets.select("digest", "node", "size"), "digest")
        return (
            members,
            texts,
            similarity_join,
            candidates.select("node", "appeal", "size", signatures),
        )


def _canonical_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
