"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007), implemented as a join and an aggregation.

The model is a hash-partitioned count table of all n-grams up to its order. Documents are exploded into n-grams and
joined to that table, and the word scores are summed per document. The model is never collected or broadcast. Join rows
are shuffled in packed form; see `tally`.

A word's score is count(n-gram) / count(context) for the longest observed n-gram ending at that word, multiplied by
`backoff` for each longer, unseen one. Unigrams use (count + 1) / (total words + 1), so unseen words also score above 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.llm import tally
from coursemart.llm.arrays import (
    TokenizedTexts,
    counts_to_offsets,
    combine_hashes,
    mix64,
    find_run_offsets,
    sum_runs,
    expand_runs,
    slice_texts,
)
from coursemart.llm.groups import select_id_and_text
from coursemart.llm.tally import CountTable, SortedKeys, unpack_totals

# N-grams are keyed by hash. About one in 2 ** 24 collides with another, which inflates its count.
_SPARE_BITS = 24
# Estimated bytes of text per distinct n-gram of a given order within a block.
_BYTES_PER_NGRAM = 10


@dataclass(frozen=True)
class _Ngrams:
    """The exploded n-grams of a block, sorted by n-gram order and then end position. The empty n-gram comes last.

    `owners` holds each n-gram's source row index. `endings` holds, per order, the index of each n-gram's last word.
    """

    keys: SortedKeys
    n_words: np.ndarray
    owners: np.ndarray
    endings: list[np.ndarray]

    def own_counts(self) -> np.ndarray:
        """Return the frequency of each n-gram within its own document."""
        key_indices = np.repeat(
            np.arange(len(self.keys.bounds) - 1, dtype=np.int32), self.keys.counts()
        )
        by_document = SortedKeys(
            (),
            self.keys.order,
            find_run_offsets(key_indices, self.owners[self.keys.order]),
        )
        return by_document.per_occurrence(by_document.counts().astype(np.int32))


@dataclass(frozen=True)
class _BackoffModel:
    table: CountTable
    order: int
    backoff: float

    def count(self, block: pa.Table) -> pa.Table:
        """Return the block's partial counts for the count table. The empty n-gram holds the total word count."""
        ngrams = self._explode(block)
        in_corpus = block["counted"].to_numpy()
        weights = np.append(in_corpus, ngrams.n_words @ in_corpus).astype(np.int32)
        return self.table.requests(block, ngrams.keys, weights[ngrams.owners])

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = self._explode(block)
        in_corpus = block["counted"].to_numpy()
        in_doc_counts = ngrams.own_counts() * np.append(in_corpus, False)[ngrams.owners]
        corpus_counts = ngrams.keys.per_occurrence(unpack_totals(responses))
        corpus_counts -= in_doc_counts
        *counts_by_order, (total_words,) = np.split(
            corpus_counts,
            np.cumsum([len(end_indices) for end_indices in ngrams.endings]),
        )

        n_other_words = np.repeat(
            total_words - ngrams.n_words * in_corpus, ngrams.n_words
        )
        scores = (counts_by_order[0] + 1) / (n_other_words + 1)
        context_counts = counts_by_order[0]
        for end_indices, counts in zip(
            ngrams.endings[1:], counts_by_order[1:], strict=True
        ):
            relative_freq = counts / np.maximum(
                context_counts[end_indices - 1], np.maximum(counts, 1)
            )
            scores[end_indices] = np.where(
                counts > 0, relative_freq, scores[end_indices] * self.backoff
            )
            context_counts = np.zeros_like(context_counts)
            context_counts[end_indices] = counts
        offsets = counts_to_offsets(ngrams.n_words)
        columns = {
            "doc_id": block["doc_id"],
            "n_words": ngrams.n_words,
            "n_unseen": sum_runs(counts_by_order[0] == 0, offsets),
            "log10_score": sum_runs(np.log10(scores), offsets, np.float64),
        }
        return pa.table(columns).filter(block["scored"])

    def _explode(self, block: pa.Table) -> _Ngrams:
        tokenized = (
            TokenizedTexts.of(block["text"][rows], lower=True)
            for rows in slice_texts(block["text"])
        )
        word_hashes, n_words = map(
            np.concatenate,
            zip(*((chunk.hashes(), chunk.counts) for chunk in tokenized), strict=True),
        )
        doc_indices, positions = expand_runs(n_words)
        doc_indices, ngram_hashes, keys, ends_by_order = (
            doc_indices.astype(np.int32),
            word_hashes,
            [],
            [],
        )
        for context_length in range(self.order):
            ends_by_order.append(np.flatnonzero(positions >= context_length))
            keys.append(self.table.keys_of(mix64(ngram_hashes[ends_by_order[-1]])))
            ngram_hashes = combine_hashes(np.roll(ngram_hashes, 1), word_hashes)
        keys = np.concatenate([*keys, np.zeros(1, np.uint64)])
        doc_indices = np.concatenate(
            [
                *(doc_indices[end_indices] for end_indices in ends_by_order),
                np.int32([len(block)]),
            ]
        )
        return _Ngrams(SortedKeys.of(keys), n_words, doc_indices, ends_by_order)


def score_documents(
    docs_df: DataFrame,
    corpus_df: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each document with a stupid-backoff n-gram model.

    Returns `doc_id`, `n_words`, `n_unseen` (out-of-vocabulary words), `log10_score` and per-word `perplexity`.

    The model is built from all of `corpus_df`. If that is omitted, it is built from `docs_df` and scoring is
    leave-one-out, since a document's own n-grams would otherwise always count as observed. Words are split on ASCII
    whitespace with A-Z lower-cased. N-grams never span documents, and the first words of a document use a shorter
    context with no backoff penalty.

    Texts are never truncated. A null or blank text scores 0 and has a null perplexity. Ids (including nulls) are passed
    through, and duplicate rows count as separate documents. Other columns are ignored. Empty input returns an empty
    result, and an empty model treats every word as unseen.
    """
    input_df = select_id_and_text(docs_df).withColumns(
        {"scored": F.lit(True), "counted": F.lit(corpus_df is None)}
    )
    if corpus_df is not None:
        input_df = input_df.union(
            select_id_and_text(corpus_df).withColumns(
                {"scored": F.lit(False), "counted": F.lit(True)}
            )
        )
    blocks, n_bytes = tally.partition_documents(input_df)
    model = _BackoffModel(
        CountTable.sized_for(order * n_bytes / _BYTES_PER_NGRAM, _SPARE_BITS),
        order,
        backoff,
    )
    schema = "doc_id long, n_words long, n_unseen long, log10_score double"
    scores_df = tally.map_blocks_with_responses(
        blocks, model.table.answers(tally.ask(blocks, model.count)), model.score, schema
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )
