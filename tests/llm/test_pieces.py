"""Tests for BPE encoding against SentencePiece and a naive reference, and for encode/decode round trips."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from coursemart.llm import pieces
from coursemart.llm.arrays import GOLDEN_RATIO_64
from coursemart.llm.jobs import PIECE_MODEL, load_default_vocabulary, read_table
from coursemart.llm.merges import is_dropped
from coursemart.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples

TEXTS = [
    "  Two  spaces,\ttabs\nand <s> 123 ",
    " " * 150 + "=" * 99 + "thethething" * 20,
    "日本語と🙂 mixed, naïve ǅ\ufeff\uffff",
    *(generate_text(seed, 30) for seed in range(5)),
    *("".join(random.Random(seed).choices("thein r", k=200)) for seed in range(5)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def test_ids_match_sentencepiece_without_dropout(
    spark, corpus_dir, vocabulary, library
):
    texts = TEXTS + [
        row.text for row in read_table(spark, corpus_dir, "documents").take(300)
    ]
    actual = collect_sorted_tuples(
        pieces.encode(
            create_documents_df(spark, enumerate(texts)), vocabulary, dropout=0
        ),
        "doc_id",
        "ids",
    )
    assert [ids for _, ids in actual] == library.encode(texts, num_threads=1)


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1])
def test_bpe_dropout_matches_whole_text_reference(vocabulary, library, dropout):
    def reference_encode(text, key):
        symbols = list(enumerate("▁" + text.replace(" ", "▁")))
        dropped = set()
        while True:
            pairs = enumerate(zip(symbols, symbols[1:], strict=False))
            candidates = [
                (start, library.piece_to_id(left + right), i)
                for i, ((start, left), (_, right)) in pairs
            ]
            candidates = [
                merge
                for merge in candidates
                if merge[1] != library.unk_id() and merge[:2] not in dropped
            ]
            if not candidates:
                break
            start, piece_id, i = min(
                candidates, key=lambda merge: -library.get_score(merge[1])
            )
            if is_dropped(
                np.uint64([start]) * GOLDEN_RATIO_64 + np.uint64(key),
                np.array([piece_id]),
                dropout,
            )[0]:
                dropped.add((start, piece_id))
            else:
                symbols[i : i + 2] = [(start, library.id_to_piece(piece_id))]
        for _, symbol in symbols:
            in_vocabulary = library.piece_to_id(symbol) != library.unk_id()
            yield from library.piece_to_id(
                [symbol]
                if in_vocabulary
                else [f"<0x{byte:02X}>" for byte in symbol.encode()]
            )

    actual = vocabulary.encode(
        pa.array(TEXTS), np.arange(len(TEXTS), dtype=np.uint64), dropout
    )
    assert actual.to_pylist() == [
        list(reference_encode(text, key)) for key, text in enumerate(TEXTS)
    ]


@pytest.mark.parametrize("stretch_bytes", [16, 37, 500])
def test_chunked_merging_does_not_change_ids(vocabulary, monkeypatch, stretch_bytes):
    texts = pa.array([None, *TEXTS, "", "🙂日é" * 50, None, "x" * 700, ""])
    keys = np.arange(len(texts), dtype=np.uint64)
    expected = vocabulary.encode(texts, keys, 0.3)
    monkeypatch.setattr(pieces, "STRETCH_BYTES", stretch_bytes)
    monkeypatch.setattr(pieces, "CUT_SEARCH_BYTES", 16)
    assert vocabulary.encode(texts, keys, 0.3) == expected


def test_peak_memory_is_bounded_relative_to_text_size(vocabulary):
    texts = pa.array([generate_text("long", 20_000) * 100])
    tracemalloc.start()
    try:
        vocabulary.encode(texts, np.zeros(1, np.uint64), 0.1)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 10 * texts.nbytes


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [*enumerate(TEXTS), (99, generate_text("long", 60_000)), *EDGE_CASE_ROWS]
    encoded_df = pieces.encode(
        create_documents_df(spark, rows), vocabulary, dropout=0.3
    )
    assert collect_sorted_tuples(pieces.decode(encoded_df, vocabulary)) == sort_rows(
        rows
    )
    actual = collect_sorted_tuples(encoded_df)
    assert all(
        round_trip and n_pieces == len(ids or [])
        for _, ids, n_pieces, round_trip in actual
    )
    assert (9001, None, 0, True) in actual and (9002, [], 0, True) in actual


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(
    spark, vocabulary
):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(0, 200)) for doc_id in range(6)]
    )
    baseline = collect_sorted_tuples(pieces.encode(docs_df, vocabulary))
    assert baseline == collect_sorted_tuples(
        pieces.encode(docs_df.coalesce(1), vocabulary)
    )
    assert (
        len(
            {
                tuple(row[1])
                for row in baseline
                + collect_sorted_tuples(pieces.encode(docs_df, vocabulary, seed=1))
            }
        )
        == 12
    )


def test_decode_skips_control_ids_and_replaces_invalid_ids(spark, vocabulary, library):
    word_id, lead_byte_id = library.piece_to_id(["▁the", "<0xC3>"])
    rows = [(1, [1, word_id, 2]), (2, [word_id, None, -1, 2**40]), (3, [lead_byte_id])]
    decoded_df = pieces.decode(
        create_small_df(spark, rows, "doc_id long, ids array<long>"), vocabulary
    )
    assert collect_sorted_tuples(decoded_df) == [
        (1, "the"),
        (2, "the" + " ⁇ " * 3),
        (3, "\ufffd"),
    ]


def test_encode_and_decode_handle_empty_input(spark, vocabulary):
    assert (
        pieces.decode(
            pieces.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )
