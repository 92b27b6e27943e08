"""MinHash signatures over the character shingles of lines, split into LSH bands."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from coursemart.llm.arrays import mix64, hash_multipliers, sorted_unique, slice_texts

_EMPTY_BIN = np.uint32(0xFFFFFFFF)
# High bits of each signature value, reserved for the number of the densification attempt that filled it.
_ATTEMPT_BITS = 10


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class MinHash:
    """One-permutation MinHash with densification (Shrivastava, 2017), with `bands` * `band_rows` values per signature.

    Each shingle is hashed once into one of the signature's bins, and each bin keeps its minimum hash. An empty bin
    copies the first non-empty bin in its own random probe sequence. Two lines with Jaccard similarity s share a band
    with a probability of about 1 - (1 - s ** band_rows) ** bands: by default 99.7% at 0.8, and 99.99% at 0.85 or above.
    A line shorter than the shingle size is treated as a single shingle.
    """

    def __init__(self, shingle_chars: int = 5, bands: int = 32, band_rows: int = 8):
        if bands * band_rows >= 1 << _ATTEMPT_BITS:
            raise ValueError(
                f"A signature must have fewer than {1 << _ATTEMPT_BITS} values"
            )
        self.shingle_chars = shingle_chars
        self.bands = bands
        self.band_rows = band_rows
        self._character_factors = hash_multipliers(shingle_chars)

    def shingles(self, line: str) -> np.ndarray:
        """Return the line's distinct shingles as sorted 64-bit hashes."""
        code_points = _code_points(line.ljust(self.shingle_chars, "\n")).astype(
            np.uint64
        )
        return sorted_unique(np.correlate(code_points, self._character_factors))

    def band_keys(self, lines: pa.ChunkedArray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each line and band."""
        n_bins = self.bands * self.band_rows
        probe_order = np.argsort(
            hash_multipliers(n_bins * n_bins).reshape(n_bins, -1)
        ).T
        multipliers = hash_multipliers(n_bins).reshape(self.bands, self.band_rows, 1)
        keys = [np.zeros((0, self.bands), np.uint64)]
        for rows in slice_texts(lines):
            signatures = _densify(self._least_by_bin(lines[rows], n_bins), probe_order)
            keys.append(
                mix64(
                    (
                        signatures.reshape(self.bands, self.band_rows, -1) * multipliers
                    ).sum(axis=1)
                ).T
            )
        return np.concatenate(keys)

    def _least_by_bin(self, lines: pa.ChunkedArray, n_bins: int) -> np.ndarray:
        """Return the minimum shingle hash in each bin, with one column per line."""
        shingle_size = self.shingle_chars
        lines = [line.ljust(shingle_size, "\n") for line in lines.to_numpy()]
        lengths = np.fromiter(map(len, lines), np.int64)
        code_points = _code_points("".join(lines) + "\n" * (shingle_size - 1))
        hashes = np.zeros(lengths.sum(), np.uint32)
        for offset in range(shingle_size):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        hashes *= np.uint32(0x85EBCA6B)
        bin_indices = np.repeat(np.arange(len(lines)) * n_bins, lengths)
        bin_indices += ((hashes >> 16) * np.uint32(n_bins)) >> 16
        hashes *= np.uint32(0xC2B2AE35)
        hashes >>= _ATTEMPT_BITS
        # Mask out shingles that would extend past the end of their line.
        hashes[np.cumsum(lengths)[:, None] - np.arange(1, shingle_size)] = _EMPTY_BIN
        min_hashes = np.full(len(lines) * n_bins, _EMPTY_BIN)
        np.minimum.at(min_hashes, bin_indices, hashes)
        return np.ascontiguousarray(min_hashes.reshape(-1, n_bins).T)


def _densify(bins: np.ndarray, probe_order: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its probe sequence.

    Copied values store the attempt number in their high bits, so taking the minimum selects the earliest attempt.
    """
    signatures = bins.copy()
    columns = np.arange(bins.shape[1])
    attempt = 0
    filled = signatures
    while len(incomplete := np.flatnonzero(filled.max(axis=0) == _EMPTY_BIN)):
        columns = columns[incomplete]
        bins = bins.take(incomplete, axis=1)
        filled = filled.take(incomplete, axis=1)
        for source_bins in probe_order[attempt : 2 * attempt + 6]:
            attempt += 1
            fill_values = bins[source_bins]
            fill_values |= np.uint32(attempt << (32 - _ATTEMPT_BITS))
            np.minimum(filled, fill_values, out=filled)
        signatures[:, columns] = filled
    return signatures
