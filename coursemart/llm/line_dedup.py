"""Corpus-wide removal of exact and near-duplicate lines.

Each distinct line gets a MinHash signature of its character shingles, split into LSH bands. Lines that share a band are
verified using the exact Jaccard similarity of their shingle sets, and union-find groups the matches into connected
components. Only the first occurrence across all lines in a component is kept.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.llm import tally
from coursemart.llm.arrays import ROW_BYTES, counts_to_offsets
from coursemart.llm.buckets import SetSimilarityJoin, JaccardThreshold
from coursemart.llm.components import with_root
from coursemart.llm.groups import (
    text_digest,
    document_key,
    select_id_and_text,
    join_salted,
    source_partition_id,
    with_salt,
    collect_salts,
    with_group_aggregates,
)
from coursemart.llm.minhash import MinHash
from coursemart.llm.scratch import Stage, release_shuffles, staging
from coursemart.llm.tally import (
    CountTable,
    SortedKeys,
    unpack_block_metadata,
    unpack_totals,
)
from coursemart.operators.staging import materialize

# Band key collisions in the count table only produce false-positive candidates.
_SPARE_BITS = 11


@dataclass(frozen=True)
class _LSHCandidateFilter:
    """Selects lines that share an LSH band with another line. Most do not, and are filtered out before the join."""

    minhash: MinHash
    table: CountTable

    def requests(self, block: pa.Table) -> pa.Table:
        band_keys = self.minhash.band_keys(block.sort_by("digest")["text"])
        keys = SortedKeys.of(self.table.keys_of(band_keys.ravel()))
        return self.table.requests(block, keys, note=keys.numbers())

    def candidates(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        bucket_sizes = unpack_totals(responses)[
            unpack_block_metadata(responses)
        ].reshape(len(block), -1)
        candidate_indices = np.flatnonzero(bucket_sizes.max(axis=1) > 1)
        block = block.sort_by("digest").take(candidate_indices)
        bucket_sizes = bucket_sizes[candidate_indices]
        shared_keys = self.minhash.band_keys(block["text"])[bucket_sizes > 1].view(
            np.int64
        )
        return pa.table(
            {
                "digest": block["digest"],
                "content": block["text"],
                # The line in the largest buckets is the most likely original among a group of near-duplicates.
                "appeal": bucket_sizes.sum(axis=1),
                "buckets": pa.ListArray.from_arrays(
                    counts_to_offsets((bucket_sizes > 1).sum(axis=1)), shared_keys
                ),
            }
        )


def _cluster_similar_lines(
    lines_df: DataFrame,
    occurrences_df: DataFrame,
    threshold: float,
    minhash: MinHash,
    stage: Stage,
) -> DataFrame:
    """Return `digest` and `root` for each distinct candidate line. Lines in one connected component share a root."""
    n_lines, n_bytes = occurrences_df.agg(
        F.count("*"), F.sum(F.col("n_bytes") + ROW_BYTES)
    ).first()
    lsh_filter = _LSHCandidateFilter(
        minhash, CountTable.sized_for(n_lines * minhash.bands, _SPARE_BITS)
    )
    blocks = tally.partition_distinct_texts(
        lines_df.select("digest", "text"), n_bytes or 0
    )
    schema = "digest binary, content string, appeal long, buckets array<long>"
    bucket_sizes_df = lsh_filter.table.answers(tally.ask(blocks, lsh_filter.requests))
    candidates_df = tally.map_blocks_with_responses(
        blocks, bucket_sizes_df, lsh_filter.candidates, schema
    )
    candidates_df = stage(
        candidates_df.withColumn("node", F.monotonically_increasing_id())
    )
    release_shuffles(lines_df.sparkSession)
    sets_df = candidates_df.select("node", "content", F.lit(0).alias("n_private"))
    bucket_entries_df = candidates_df.select(
        "node", "appeal", F.explode("buckets").alias("bucket")
    )
    components_df = SetSimilarityJoin(
        sets_df, minhash.shingles, JaccardThreshold.of(threshold), stage
    ).components(bucket_entries_df)
    return with_root(candidates_df, components_df).select("digest", "root")


def find_duplicate_lines(
    docs_df: DataFrame, threshold: float = 0.8, minhash: MinHash | None = None
) -> DataFrame:
    """Return the lines that `remove_duplicate_lines` would remove.

    Each row has the `document` key, the zero-based `line_no`, and the retained line's `kept_doc_id` and `kept_line_no`.
    """
    lines_df = select_id_and_text(docs_df).select(
        document_key().alias("document"), F.split("text", "\n").alias("lines")
    )
    lines_df = lines_df.select(
        "document", F.posexplode_outer("lines").alias("line_no", "text")
    )
    lines_df = lines_df.filter(
        F.ltrim("text", F.lit(string.whitespace)) != ""
    ).withColumn("digest", text_digest(F.col("text")))
    with staging(docs_df.sparkSession, "lines") as stage:
        occurrences_df = lines_df.select(
            "document", "line_no", "digest", F.octet_length("text").alias("n_bytes")
        )
        occurrences_df = stage(
            with_salt(occurrences_df, "document", "line_no", source_partition_id())
        )
        clusters_df = _cluster_similar_lines(
            lines_df, occurrences_df, threshold, minhash or MinHash(), stage
        )

        sort_key = F.struct(
            F.isnull("document.doc_id").alias("unnamed"), "document", "line_no"
        )
        digests_df = occurrences_df.groupBy("digest").agg(
            collect_salts().alias("place_salts"),
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
        )
        digests_df = stage(
            digests_df.join(clusters_df, "digest", "left").filter(
                "copies > 1 OR root IS NOT NULL"
            )
        )
        exact_only_df = digests_df.filter("root IS NULL").withColumn(
            "keeper", F.col("first")
        )
        clustered_df = with_group_aggregates(
            digests_df.filter("root IS NOT NULL"),
            "root",
            "digest",
            keeper=F.min("first"),
        )
        digests_df = exact_only_df.unionByName(clustered_df).selectExpr(
            "digest", "place_salts AS salts", "keeper"
        )
        duplicates_df = join_salted(occurrences_df, digests_df, ["digest"]).filter(
            sort_key != F.col("keeper")
        )
        retained_exprs = (
            "keeper.document.doc_id AS kept_doc_id",
            "keeper.line_no AS kept_line_no",
        )
        duplicates_df = materialize(
            duplicates_df.selectExpr("document", "line_no", *retained_exprs)
        )
    release_shuffles(docs_df.sparkSession)
    return duplicates_df


def remove_duplicate_lines(
    docs_df: DataFrame, threshold: float = 0.8, minhash: MinHash | None = None
) -> DataFrame:
    """Deduplicate lines, returning `doc_id`, `n_lines`, `n_removed` and the deduplicated `text` for each row.

    Texts are split on line feeds, and lines are compared without normalisation. Two lines match if the Jaccard
    similarity of their character shingle sets is at least `threshold`. Each connected component keeps its first line,
    ordered by document id (nulls last) and then line number. Blank lines are always kept.

    Texts and lines are never truncated. A null text has no lines and stays null. Rows with the same id and text count
    as one document and each get its result; different texts with the same id are ordered by hash. Other columns are
    ignored, and empty input returns an empty result.
    """
    removed_lines = find_duplicate_lines(docs_df, threshold, minhash).groupBy(
        "document"
    )
    removed_lines = removed_lines.agg(F.collect_set("line_no").alias("gone"))
    docs_df = (
        select_id_and_text(docs_df)
        .withColumn("document", document_key())
        .join(removed_lines, "document", "left")
    )
    n_breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    docs_df = docs_df.withColumns(
        {
            "n_breaks": n_breaks,
            "lines": F.when(F.isnotnull("gone"), F.split("text", "\n")),
        }
    )
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), "n_breaks"), "gone"),
        lambda i: F.get("lines", i),
    )
    return docs_df.select(
        "doc_id",
        F.coalesce(F.col("n_breaks") + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.isnull("lines"), F.col("text"))
        .otherwise(F.array_join(retained_lines, "\n"))
        .alias("text"),
    )
