"""Batched SentencePiece BPE merging with seeded dropout.

A priority queue holds a merge candidate for each pair of adjacent symbols that forms a piece. The highest-scoring
candidate is popped first, with ties going to the leftmost. A keyed hash determines whether it is permanently dropped or
merged, in which case the new symbol forms candidates with its neighbours (Provilkov et al., 2020).

A merge cannot span two characters that are never adjacent in any piece. Each text therefore splits into short segments
with independent queues, which are processed in lockstep, one candidate per segment per step.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from coursemart.llm.arrays import GOLDEN_RATIO_64, mix64, mix64_scalar

# Sentinels for symbol pairs that do not form a piece: TOUCHING if they are adjacent within some piece, otherwise APART.
APART, TOUCHING = -1, -2

# Longer segments would stall the vectorised loop, so each is merged separately using a heap.
_LONG_SEGMENT = 64
_NO_MERGE = 1 << 62
_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class MergeRules:
    """Maps symbol pairs to merged pieces, using a linear-probing hash table that supports vectorised lookups.

    `priorities` stores each piece's score rank in the upper 32 bits, so lower values merge first. It ends with two
    `_NO_MERGE` entries, for `TOUCHING` and `APART`.
    """

    n_pieces: int
    slot_keys: np.ndarray
    slot_pieces: np.ndarray
    priorities: np.ndarray

    @staticmethod
    def of(piece_ids: dict[str, int], scores: np.ndarray) -> MergeRules:
        """Build merge rules for the normal pieces in `piece_ids`. `scores` must cover every id in the vocabulary."""
        pairs = {pair: TOUCHING for piece in piece_ids for pair in pairwise(piece)}
        pairs |= {
            (piece[:i], piece[i:]): piece_ids[piece]
            for piece in piece_ids
            for i in range(1, len(piece))
        }
        entries = {
            piece_ids[a] * len(scores) + piece_ids[b]: piece
            for (a, b), piece in pairs.items()
            if a in piece_ids and b in piece_ids
        }
        keys = np.array(list(entries), np.int64)
        n_slots = 1 << (3 * len(keys)).bit_length()
        slot_keys = [-1] * n_slots
        slot_pieces = [APART] * n_slots
        for key, slot in zip(entries, _home_slots(keys, n_slots).tolist(), strict=True):
            while slot_keys[slot] >= 0:
                slot = (slot + 1) % n_slots
            slot_keys[slot], slot_pieces[slot] = key, entries[key]
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        priorities = np.append(ranks << 32, [_NO_MERGE, _NO_MERGE])
        key_type = np.min_scalar_type(-(len(scores) ** 2))
        return MergeRules(
            len(scores),
            np.array(slot_keys, key_type),
            np.array(slot_pieces, np.int32),
            priorities,
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or `TOUCHING` or `APART` if there is none."""
        keys = left * np.int64(self.n_pieces) + right
        slots = _home_slots(keys, len(self.slot_keys))
        stored_keys = self.slot_keys.take(slots)
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) & (
                len(self.slot_keys) - 1
            )
            stored_keys = self.slot_keys.take(next_slots)
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self.slot_pieces.take(slots)

    def merged_one(self, left: int, right: int) -> int:
        key = left * self.n_pieces + right
        n_slots = len(self.slot_keys)
        slot = (key * int(GOLDEN_RATIO_64) % (1 << 64) * n_slots) >> 64
        while self.slot_keys.item(slot) not in (key, -1):
            slot = (slot + 1) % n_slots
        return self.slot_pieces.item(slot)


def _home_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return (
        (keys.view(np.uint64) * GOLDEN_RATIO_64) >> (65 - n_slots.bit_length())
    ).view(np.int64)


def is_dropped(
    position_keys: np.ndarray, pieces: np.ndarray, dropout: float
) -> np.ndarray:
    """Return whether dropout skips each merge, based on a hash of the piece id and the key of its start position."""
    return _is_sampled(mix64(position_keys + pieces.astype(np.uint64)), dropout)


def _is_sampled(hashes, probability: float):
    """Return True for a `probability` fraction of all 64-bit hashes. Accepts a scalar or an array."""
    return (hashes >> 11) < int(probability * (1 << 53))


def merge(
    rules: MergeRules,
    symbols: np.ndarray,
    starts: np.ndarray,
    position_keys: np.ndarray,
    dropout: float,
) -> np.ndarray:
    """Apply BPE merges to the concatenated `symbols` of texts beginning at `starts`, with one dropout key per position.

    Returns the id of the piece that starts at each position, or -1 where the previous piece continues.
    """
    symbols = symbols.copy()
    candidates = np.append(rules.merged(symbols[:-1], symbols[1:]), np.int32(APART))[
        : len(symbols)
    ]
    candidates[starts[starts > 0] - 1] = APART
    ends = np.flatnonzero(candidates == APART) + 1
    lengths = np.diff(ends, prepend=0)
    is_long = lengths > _LONG_SEGMENT
    for segment in map(slice, ends[is_long] - lengths[is_long], ends[is_long]):
        symbols[segment] = _merge_by_heap(
            rules, symbols[segment].tolist(), position_keys[segment], dropout
        )
    segments = np.column_stack([ends - lengths, ends])[~is_long & (lengths > 1)]

    # The queues of all short segments share one array, with each candidate stored at the position of its left symbol.
    positions = np.arange(len(symbols) + 1)
    next_pos, prev_pos = positions + 1, positions - 1
    queue = np.append(rules.priorities.take(candidates), _NO_MERGE) | positions
    while len(segments):
        best = np.minimum.reduceat(queue, segments.ravel())[::2]
        active_indices = np.flatnonzero(best < _NO_MERGE)
        segments = segments.take(active_indices, axis=0)
        left = best.take(active_indices) & _POSITION_MASK
        queue[left] = _NO_MERGE

        merge_indices = np.flatnonzero(
            ~is_dropped(position_keys.take(left), candidates.take(left), dropout)
        )
        left, (segment_start, segment_end) = (
            left.take(merge_indices),
            segments.take(merge_indices, axis=0).T,
        )
        right = next_pos.take(left)
        pair_end = next_pos.take(right)
        symbols[left], symbols[right], queue[right] = (
            candidates.take(left),
            -1,
            _NO_MERGE,
        )
        next_pos[left], prev_pos[pair_end] = pair_end, left

        left = np.concatenate(
            [
                prev_pos.take(left.compress(left > segment_start)),
                left.compress(pair_end < segment_end),
            ]
        )
        candidates[left] = pieces = rules.merged(
            symbols.take(left), symbols.take(next_pos.take(left))
        )
        queue[left] = rules.priorities.take(pieces) | left
    return symbols


def _merge_by_heap(
    rules: MergeRules, symbols: list[int], position_keys: np.ndarray, dropout: float
) -> list[int]:
    n_symbols = len(symbols)
    next_pos = list(range(1, n_symbols + 2))
    prev_pos = list(range(-1, n_symbols))
    heap: list[tuple[int, int, int, int]] = []
    # Cache lookups, since long segments usually repeat a few characters.
    lookup_merge = cache(rules.merged_one)

    def push_candidate(left: int) -> None:
        right = next_pos[left]
        if (
            left >= 0
            and right < n_symbols
            and (piece := lookup_merge(symbols[left], symbols[right])) >= 0
        ):
            heapq.heappush(
                heap, (rules.priorities.item(piece), left, next_pos[right], piece)
            )

    for position in range(n_symbols):
        push_candidate(position)
    while heap:
        _, left, pair_end, piece = heapq.heappop(heap)
        right = next_pos[left]
        is_stale = symbols[left] < 0 or next_pos[right] != pair_end
        if is_stale or _is_sampled(
            mix64_scalar(position_keys.item(left) + piece), dropout
        ):
            continue
        symbols[left], symbols[right], next_pos[left], prev_pos[pair_end] = (
            piece,
            -1,
            pair_end,
            left,
        )
        push_candidate(prev_pos[left])
        push_candidate(left)
    return symbols
