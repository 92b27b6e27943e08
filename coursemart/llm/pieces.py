"""SentencePiece encoding and decoding, with seeded BPE dropout.

Dropout exposes a model to varied segmentations of the same text. It is deterministic given the seed, document and
position, so task retries and repartitioning produce the same token ids; use a new seed for each epoch. Without dropout,
the ids match the SentencePiece library's. Neither encoding nor decoding shuffles, and the vocabulary is shipped in the
task closure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coursemart.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    flatten_utf8,
    slice_by_size,
    split_batches,
)
from coursemart.llm.groups import select_id_and_text
from coursemart.llm.merges import APART, MergeRules, merge

# Merging uses about 100 bytes of memory per input byte, so long texts are processed in chunks.
STRETCH_BYTES = 1 << 19
CUT_SEARCH_BYTES = 1 << 12

_SPACE_MARK = "▁"
_PROBE_TEXT = "  Unnormalised ﬁgures:\t12 straßen,  the segmentation "


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data & 0xC0) != 0x80)


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed BPE vocabulary with byte fallback.

    `character_ids` maps each code point to its piece id or to `unknown_id`. Its last entry is always `unknown_id`.
    """

    rules: MergeRules
    character_ids: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    unknown_id: int

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as token ids. `keys` holds one 64-bit dropout key per text."""
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, text_offsets = flatten_utf8(prefixed_texts)
        ids = []
        id_offsets = np.zeros(len(text_offsets), np.int64)
        for start, end in pairwise(self._cuts(data)):
            chunk = data[start:end]
            byte_bounds = text_offsets.clip(start, end) - start
            char_offsets = _character_offsets(chunk)
            char_bounds = np.searchsorted(char_offsets, byte_bounds)
            position_keys = np.repeat(
                keys - char_bounds[:-1].astype(np.uint64) * GOLDEN_RATIO_64,
                np.diff(char_bounds),
            )
            position_keys += (
                np.arange(len(char_offsets), dtype=np.uint64) * GOLDEN_RATIO_64
            )
            symbols = merge(
                self.rules, self._symbols(chunk), char_bounds, position_keys, dropout
            )
            ids_by_byte = self._ids_by_byte(chunk, char_offsets, symbols)
            token_starts = np.flatnonzero(ids_by_byte >= 0)
            ids.append(ids_by_byte[token_starts])
            id_offsets += np.searchsorted(token_starts, byte_bounds)
            # Advance the keys so that positions stay continuous when a text spans multiple chunks.
            keys = keys + np.diff(char_bounds).astype(np.uint64) * GOLDEN_RATIO_64
        return pa.ListArray.from_arrays(
            id_offsets, np.concatenate(ids), mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.surfaces.take(flat_ids), mask=ids.is_null()
            ),
            b"",
        )
        texts = [
            data and data.removeprefix(b" ").decode(errors="replace")
            for data in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _cuts(self, data: np.ndarray) -> list[int]:
        """Return chunk boundaries from 0 to `len(data)`, about `STRETCH_BYTES` apart, that no merge can cross."""
        boundaries = [0]
        for search_start in range(
            STRETCH_BYTES, len(data) - CUT_SEARCH_BYTES, STRETCH_BYTES
        ):
            char_offsets = search_start + _character_offsets(
                data[search_start : search_start + CUT_SEARCH_BYTES]
            )
            symbols = self._symbols(data[char_offsets[0] : char_offsets[-1]])
            boundaries += char_offsets[1:-1][
                self.rules.merged(symbols[:-1], symbols[1:]) == APART
            ][:1].tolist()
        return [*boundaries, len(data)]

    def _symbols(self, data: np.ndarray) -> np.ndarray:
        """Return the piece id of each character."""
        return self.character_ids.take(
            np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32),
            mode="clip",
        )

    def _ids_by_byte(
        self, data: np.ndarray, char_offsets: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the token id starting at each byte, or -1. Unknown characters fall back to one token per byte."""
        ids_by_byte = np.full(len(data), -1, np.int32)
        ids_by_byte[char_offsets] = symbols
        unknown_indices = np.flatnonzero(symbols == self.unknown_id)
        starts = char_offsets[unknown_indices]
        ends = np.append(char_offsets, len(data))[unknown_indices + 1]
        fallback_offsets = np.concatenate(
            [(starts + i)[starts + i < ends] for i in range(4)]
        )
        ids_by_byte[fallback_offsets] = self.byte_ids[data[fallback_offsets]]
        return ids_by_byte


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a SentencePiece model. It must be lossless: BPE with byte fallback and no normalisation."""
    model = SentencePieceProcessor(model_file=model_file)
    piece_ids = list(range(model.get_piece_size()))
    normal_pieces, byte_ids, surfaces = {}, {}, []
    for piece_id, piece in enumerate(model.id_to_piece(piece_ids)):
        if model.is_byte(piece_id):
            byte_ids[int(piece[1:-1], 16)] = piece_id
            surfaces.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            # This leaves the whitespace marker without a piece, so literal occurrences in a text use byte fallback.
            normal_pieces[piece.replace(_SPACE_MARK, " ")] = piece_id
            surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
    if len(byte_ids) != 256:
        raise ValueError(f"{model_file} has no byte fallback")
    code_point_ids = {
        ord(piece): piece_id
        for piece, piece_id in normal_pieces.items()
        if len(piece) == 1
    }
    character_ids = np.full(max(code_point_ids) + 2, model.unk_id(), np.int32)
    character_ids[list(code_point_ids)] = list(code_point_ids.values())
    rules = MergeRules.of(normal_pieces, np.array(model.get_score(piece_ids)))
    byte_lookup = np.array([byte_ids[byte] for byte in range(256)], np.int32)
    vocabulary = Vocabulary(
        rules,
        character_ids,
        byte_lookup,
        pa.array(surfaces, pa.binary()),
        model.unk_id(),
    )
    if vocabulary.encode(
        pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0
    ).to_pylist() != [model.encode(_PROBE_TEXT)]:
        raise ValueError(f"{model_file} is not a BPE model that leaves text as it is")
    return vocabulary


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode each row, returning `doc_id`, `ids`, `n_pieces` and `round_trip` (whether the ids decode to the text).

    Each candidate merge is skipped with probability `dropout`. Texts are never truncated, special-token strings are
    treated as plain text, and invalid UTF-8 is first replaced with U+FFFD. An empty text has no ids, and a null text
    has null ids and 0 pieces. A null `doc_id` is passed through and seeds the dropout like any other value, so
    duplicate rows get the same ids. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"Dropout must lie between 0 and 1, not at {dropout}")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = batch["text"].cast(pa.string())
            ids = vocabulary.encode(
                texts, batch["key"].to_numpy().view(np.uint64), dropout
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_pieces": pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
                    "round_trip": pc.equal(vocabulary.decode(ids), texts).fill_null(
                        True
                    ),
                }
            )

    keyed_df = select_id_and_text(docs_df).withColumns(
        {
            "text": F.make_valid_utf8("text"),
            "key": F.xxhash64(F.lit(seed).cast("long"), "doc_id"),
        }
    )
    return keyed_df.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, n_pieces long, round_trip boolean"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into rows of `doc_id` and `text`.

    A null `ids` array produces a null text. Control ids are skipped, null or out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 becomes U+FFFD. Rows are decoded independently, and other columns are ignored.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "text": vocabulary.decode(batch["ids"][rows]),
                    }
                )

    input_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
    )
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")
