"""Tests for substring deduplication against a reference that counts every word window in memory."""

from collections import Counter

import pytest

from coursemart.llm import tally
from coursemart.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_tuples

ROWS = [
    *(
        (
            n,
            f"{generate_text(n, n % 50)}\n{generate_text(f'shared {n % 7}', 31 + n % 7)}\t{generate_text(-n - 0.5, n % 3)}",
        )
        for n in range(60)
    ),
    (
        100,
        " ".join([generate_text("twice", 40), "between", generate_text("twice", 40)]),
    ),
    (101, "again " * 35),
    (102, "more " * 36),
    (103, generate_text("long", 60_000) + " " + generate_text("shared 6", 37)),
    (104, generate_text("shared 6", 37).upper()),
    *[(105, generate_text("row", 36))] * 2,
    *EDGE_CASE_ROWS,
]


def reference_substring_dedup(rows, window_size):
    words_by_doc = [split_words(text) for _, text in rows]
    windows_by_doc = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in words_by_doc
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    for (doc_id, _), words, windows in zip(
        rows, words_by_doc, windows_by_doc, strict=True
    ):
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize(
    ("size", "depth", "spare_bits"), [(35, 2, 2), (35, 3, -8), (3, 1, 0), (1, 2, 2)]
)
def test_matches_reference_despite_sketch_collisions(
    spark, in_many_parts, size, depth, spare_bits
):
    result_df = remove_repeated_windows(
        create_documents_df(spark, ROWS), size, depth, spare_bits
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_removed", "text"
    ) == sort_rows(reference_substring_dedup(ROWS, size))


def test_matches_reference_when_sketch_and_fingerprints_use_relay_shuffles(
    spark, in_many_parts, monkeypatch
):
    monkeypatch.setattr(tally, "FAN_OUT_BITS", 2)
    result_df = remove_repeated_windows(create_documents_df(spark, ROWS))
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_removed", "text"
    ) == sort_rows(reference_substring_dedup(ROWS, 35))


def test_spans_merge_within_but_not_across_documents(spark):
    result_df = remove_repeated_windows(
        create_documents_df(spark, [(1, "a b c d x a b"), (2, "c d")]), window_words=2
    )
    assert collect_sorted_tuples(result_df, "doc_id", "removed", "text") == [
        (1, [(0, 4), (5, 7)], "x"),
        (2, [(0, 2)], ""),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted_tuples(
        remove_repeated_windows(create_documents_df(spark, rows))
    ) == [(1, 0, 0, [], "")] * len(rows)


def test_detects_duplicate_rows_across_blocks(spark, in_many_parts):
    rows = (
        [(None, generate_text("hot", 1000))] * 7
        + [(1, "too short for a window")] * 500
        + [(2, generate_text("alone", 50))]
    )
    actual = collect_sorted_tuples(
        remove_repeated_windows(create_documents_df(spark, rows)),
        "doc_id",
        "n_words",
        "n_removed",
    )
    assert actual == [(None, 1000, 1000)] * 7 + [(1, 5, 0)] * 500 + [(2, 50, 0)]
