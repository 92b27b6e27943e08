"""Vectorised NumPy helpers for tokenising, hashing and sorting batches of text within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Assumed per-row overhead on top of the text, so that a byte limit also bounds the number of empty rows.
ROW_BYTES = 64
SLICE_BYTES = 1 << 18

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_UINT64_MASK = (1 << 64) - 1
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = values ^ (values >> 30)
    values *= np.uint64(_MIX_FACTORS[0])
    values ^= values >> 27
    values *= np.uint64(_MIX_FACTORS[1])
    values ^= values >> 31
    return values


def mix64_scalar(value: int) -> int:
    """Compute `mix64` for the low 64 bits of a single integer, avoiding the overhead of an array."""
    value &= _UINT64_MASK
    value = (value ^ value >> 30) * _MIX_FACTORS[0] & _UINT64_MASK
    value = (value ^ value >> 27) * _MIX_FACTORS[1] & _UINT64_MASK
    return value ^ value >> 31


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    combined = first * GOLDEN_RATIO_64
    combined ^= combined >> 29
    combined += second
    return combined


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudo-random odd factors for multiplicative hashing."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sum_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum `values` between consecutive offsets, the last of which must be `len(values)`. Empty runs sum to 0."""
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    sums[non_empty_runs] = np.add.reduceat(values, offsets[non_empty_runs], dtype=dtype)
    return sums


def sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable `argsort` of unsigned 64-bit keys, along with the sorted keys.

    Sorting keys with their index packed into the low bits is several times faster than `argsort`.
    """
    index_bits = len(keys).bit_length()
    truncated_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys >> truncated_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & ((1 << index_bits) - 1)
    if not truncated_bits:
        packed >>= index_bits
        return order, packed
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = np.argsort(sorted_keys, kind="stable")
        return order[fixup_order], sorted_keys[fixup_order]
    return order, sorted_keys


def flatten_utf8(
    texts: pa.Array | pa.ChunkedArray, after_each: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if after_each:
        texts = pc.binary_join_element_wise(
            texts, pa.scalar(after_each, texts.type), pa.scalar(b"", texts.type)
        )
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_size(
    sizes: np.ndarray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows of the given sizes into slices that exceed `target_bytes` by less than one row."""
    offsets = find_run_offsets(
        counts_to_offsets(sizes + ROW_BYTES)[:-1] // target_bytes
    ).tolist()
    return map(slice, offsets, offsets[1:])


def slice_texts(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `target_bytes` of `text` to bound per-batch memory usage."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], target_bytes)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with each word stored as a byte range of `data`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> TokenizedTexts:
        """Tokenise texts, lower-casing A-Z first if `lower` is set. Text i has words bounds[i]:bounds[i + 1]."""
        data, text_offsets = flatten_utf8(texts, after_each=b"\n")
        if lower:
            data = data + (data - ord("A") < 26).view(np.uint8) * np.uint8(32)
        word_boundaries = np.flatnonzero(
            np.diff((data == ord(" ")) | (data - ord("\t") < 5), prepend=True)
        )
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        return TokenizedTexts(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        block_keys = mix64(
            (
                np.arange(1, lengths.max(initial=0) // 8 + 2, dtype=np.uint64)
                + (seed << 32)
            )
            * GOLDEN_RATIO_64
        )
        hashes = mix64(
            (blocks[self.starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"))
            ^ block_keys[0]
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_indices] - 1) >> 3
        run_indices, tail_positions = expand_runs(tail_block_counts)
        word_indices = long_word_indices[run_indices]
        byte_offsets = 8 * (tail_positions + 1)
        tail_blocks = blocks[
            self.starts[word_indices] + byte_offsets
        ] & _BYTE_PREFIX_MASKS.take(lengths[word_indices] - byte_offsets, mode="clip")
        np.add.at(
            hashes, word_indices, mix64(tail_blocks ^ block_keys[tail_positions + 1])
        )
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        return hashes

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of `window_size` consecutive words within a single text."""
        return self.leading(np.maximum(self.counts - window_size + 1, 0))

    def leading(self, counts: np.ndarray) -> np.ndarray:
        """Return the indices of the first `counts[i]` words of each text i."""
        return np.arange(counts.sum()) + np.repeat(
            self.bounds[:-1] - counts_to_offsets(counts)[:-1], counts
        )

    def joined(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at `word_indices` with single spaces, into one string per pair of consecutive `offsets`."""
        word_boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [
            None,
            pa.py_buffer(word_boundaries.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.string(), len(word_boundaries) - 1, buffers
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, words_and_separators.take(2 * word_indices)
            ),
            " ",
        )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes, doubling the width per step until it reaches that size."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        hashes = combine_hashes(
            hashes[:-step] * np.uint64(2 * width + 1), hashes[step:]
        )
        width += step
    return hashes
