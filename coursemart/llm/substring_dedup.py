"""Substring deduplication with a count-min sketch prefilter.

1. Each block of documents builds a sketch of its word windows. The sketches are merged by cell range, and a window's
   estimated count is the minimum of its cells. This never underestimates, so a window estimated at 1 is unique.
2. Only the remaining candidate windows are counted exactly, by 128-bit fingerprints of their words.
3. Words covered by duplicate windows are removed.

The sketch width scales with the corpus. It is sharded like any count table, and never collected or broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coursemart.llm import tally
from coursemart.llm.arrays import (
    TokenizedTexts,
    counts_to_offsets,
    mix64,
    hash_multipliers,
    sum_runs,
    slice_texts,
    window_hashes,
)
from coursemart.llm.groups import select_id_and_text
from coursemart.llm.tally import (
    CountTable,
    SortedKeys,
    unpack_block_metadata,
    unpack_totals,
)

_BYTES_PER_WORD = 6
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


@dataclass(frozen=True)
class _WindowDeduplicator:
    window_words: int
    depth: int
    sketch: CountTable
    exact: CountTable

    def sketch_block(self, block: pa.Table) -> pa.Table:
        """Return count requests for the non-zero cells of the block's sketch."""
        _, hashes = self._windows(block, seeds=1)
        return self.sketch.requests(block, self._cells(hashes))

    def send_suspects(self, block: pa.Table, sketch_responses: pa.Table) -> pa.Table:
        starts, *fingerprint = self._windows(_in_order(block), seeds=2)
        estimates = (
            self._cells(fingerprint[0])
            .per_occurrence(unpack_totals(sketch_responses))
            .reshape(self.depth, -1)
            .min(axis=0)
        )
        candidates = np.flatnonzero(estimates > 1)
        keys = SortedKeys.of(*(half[candidates] for half in fingerprint))
        # Record each candidate's start position and key index so that the final pass does not need to rehash.
        metadata = np.concatenate(
            [np.diff(starts[candidates], prepend=0), keys.numbers()]
        )
        return self.exact.requests(block, keys, note=metadata)

    def remove_repeats(self, block: pa.Table, exact_responses: pa.Table) -> pa.Table:
        start_deltas, key_indices = unpack_block_metadata(exact_responses).reshape(
            2, -1
        )
        duplicate_starts = np.cumsum(start_deltas)[
            unpack_totals(exact_responses)[key_indices] > 1
        ]
        block = _in_order(block)
        word_offset = 0
        chunks = []
        for row_slice in slice_texts(block["text"]):
            words = TokenizedTexts.of(block["text"][row_slice])
            starts = (
                duplicate_starts[
                    slice(
                        *np.searchsorted(
                            duplicate_starts,
                            [word_offset, word_offset + len(words.starts)],
                        )
                    )
                ]
                - word_offset
            )
            chunks.append(
                _remove_windows(
                    block["doc_id"][row_slice], words, starts, self.window_words
                )
            )
            word_offset += len(words.starts)
        return pa.concat_tables(chunks)

    def _windows(self, block: pa.Table, seeds: int) -> list[np.ndarray]:
        """Return each window's starting word index within the block, followed by one array of hashes per seed."""
        word_offset, chunks = 0, []
        for row_slice in slice_texts(block["text"]):
            words = TokenizedTexts.of(block["text"][row_slice])
            starts = words.window_starts(self.window_words)
            hashes = (
                mix64(window_hashes(words.hashes(seed), self.window_words)[starts])
                for seed in range(seeds)
            )
            chunks.append((starts + word_offset, *hashes))
            word_offset += len(words.starts)
        return list(map(np.concatenate, zip(*chunks, strict=True)))

    def _cells(self, hashes: np.ndarray) -> SortedKeys:
        """Return each window's cell in every sketch row, in row-major order. The rows partition the key space."""
        width = -(-(1 << self.sketch.key_bits) // self.depth)
        cells = [
            self.sketch.keys_of(hashes * multiplier) // self.depth + row * width
            for row, multiplier in enumerate(hash_multipliers(self.depth))
        ]
        return SortedKeys.of(np.concatenate(cells))


def _in_order(block: pa.Table) -> pa.Table:
    """Sort the rows so that every pass sees the same order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _remove_windows(
    doc_ids: pa.ChunkedArray,
    words: TokenizedTexts,
    starts: np.ndarray,
    window_words: int,
) -> pa.Table:
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window_words) | (np.diff(doc_indices) > 0)
    span_starts = starts[is_boundary[:-1]]
    span_ends = starts[is_boundary[1:]] + window_words
    doc_indices = doc_indices[is_boundary[:-1]]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(words.bounds)))
    spans = pa.StructArray.from_arrays(
        [
            span_starts - words.bounds[doc_indices],
            span_ends - words.bounds[doc_indices],
        ],
        ["start", "end"],
    )

    run_lengths = np.diff(
        np.column_stack([span_starts, span_ends]).ravel(),
        prepend=0,
        append=len(words.starts),
    )
    retained_indices = np.flatnonzero(
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    )
    n_removed = sum_runs(span_ends - span_starts, span_offsets)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "text": words.joined(
                retained_indices, counts_to_offsets(words.counts - n_removed)
            ),
        }
    )


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 35,
    sketch_depth: int = 2,
    sketch_spare_bits: int = 2,
) -> DataFrame:
    """Remove all words covered by a window of `window_words` words that is duplicated within or across documents.

    For each row, returns `doc_id`, `n_words`, `n_removed`, the `removed` spans (zero-based, end-exclusive word indices)
    and `text` (the remaining words joined by single spaces). Duplicates are detected on the original input, and every
    occurrence is removed. The sketch has `sketch_depth` rows of about 2 ** `sketch_spare_bits` cells per window; its
    size does not affect the result.

    Texts are never truncated. A null or blank text has no words and becomes an empty string. Ids pass through even if
    null, and identical rows count as duplicates of each other. Other columns are ignored, and empty input gives an
    empty result.
    """
    blocks, n_bytes = tally.partition_documents(select_id_and_text(docs))
    n_windows = n_bytes / _BYTES_PER_WORD
    sketch = CountTable.sized_for(n_windows * sketch_depth, sketch_spare_bits)
    deduplicator = _WindowDeduplicator(
        window_words, sketch_depth, sketch, CountTable.sized_for(n_windows, 64)
    )
    sketch_responses = sketch.answers(tally.ask(blocks, deduplicator.sketch_block))
    candidate_requests = tally.map_blocks_with_responses(
        blocks, sketch_responses, deduplicator.send_suspects, tally.REQUESTS_SCHEMA
    )
    return tally.map_blocks_with_responses(
        blocks,
        deduplicator.exact.answers(candidate_requests),
        deduplicator.remove_repeats,
        _RESULT_SCHEMA,
    )
