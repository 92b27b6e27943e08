"""Tests for fuzzy line deduplication against an all-pairs reference, and for LSH banding recall."""

import random

import numpy as np
import pyarrow as pa
import pytest

from coursemart.llm.line_dedup import remove_duplicate_lines
from coursemart.llm.minhash import MinHash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    find_connected_components,
    sort_rows,
    generate_text,
    find_similar_pairs,
    split_words,
)
from tests.support import collect_sorted_tuples


def shingles(line):
    return {line[i : i + 5] for i in range(max(len(line) - 4, 1))}


def reference_line_dedup(rows):
    unique_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    occurrences = [
        (row, line_no, line)
        for row in unique_rows
        for line_no, line in enumerate((row[1] or "").split("\n"))
    ]
    occurrences = [
        occurrence for occurrence in occurrences if split_words(occurrence[2])
    ]
    components = find_connected_components(
        len(occurrences),
        find_similar_pairs([shingles(line) for *_, line in occurrences]),
    )
    removed = {
        occurrence[:2]
        for i, occurrence in enumerate(occurrences)
        if i != min(components[i])
    }
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if ((doc_id, text), line_no) not in removed
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )


def test_keeps_one_line_per_connected_component(spark, in_many_parts):
    rng = random.Random(0)
    lines = [
        apply_random_edits(generate_text(size, size), variant, variant % 4)
        for size in (6, 12, 25, 40)
        for variant in range(40)
    ]
    lines += (
        [generate_text(seed, 9) for seed in range(100, 140)]
        + ["All rights reserved."] * 100
        + ["", " ", "ok", "ok!"] * 3
    )
    lines += [
        generate_text("long", 9000),
        apply_random_edits(generate_text("long", 9000), 0, 50),
    ]
    rng.shuffle(lines)
    rows = [(100 - i, "\n".join(lines[i::45])) for i in range(45)] + EDGE_CASE_ROWS
    assert collect_sorted_tuples(
        remove_duplicate_lines(create_documents_df(spark, rows))
    ) == sort_rows(reference_line_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("n_chars", [22, 76, 400, 2704])
def test_banding_has_high_recall_at_similarity_threshold(n_chars):
    texts = [generate_text(seed, n_chars // 3 + 5) for seed in range(500)]
    shift = (n_chars - 4) // 9
    lines = (
        pa.chunked_array([[text[offset : offset + n_chars] for text in texts]])
        for offset in (0, shift)
    )
    original_keys, shifted_keys = map(MinHash().band_keys, lines)
    assert (original_keys == shifted_keys).any(axis=1).mean() >= 0.98
    assert not (original_keys == np.roll(shifted_keys, 1, axis=0)).any()
