"""Tests for spaced-seed decontamination, checked against brute-force alignment. Benchmark items are synthetic."""

import random
from itertools import combinations

import pytest

from coursemart.llm.decontamination import SpacedSeeds
from coursemart.llm.jobs import read_table
from coursemart.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_tuples


def create_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def replace_words(text, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize("broadcast_seeds", [0, 1000])
def test_detects_overlaps_with_up_to_two_substitutions_but_not_three(
    spark, in_many_parts, broadcast_seeds
):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, n % 3)} {replace_words(generate_text('item', 13), positions)} end",
        )
        for n, positions in enumerate(substitutions)
    ]
    seeds = SpacedSeeds(broadcast_seeds=broadcast_seeds)
    report_df = seeds.report(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(1, generate_text("item", 13))]),
    )
    assert [row[1] for row in collect_sorted_tuples(report_df)] == [
        len(positions) <= 2 for positions in substitutions
    ]
    assert "Python" not in get_physical_plan(report_df) and (
        "Broadcast" in get_physical_plan(report_df)
    ) == bool(broadcast_seeds)


def test_overlaps_match_brute_force_longest_run_per_alignment(spark):
    rng = random.Random(0)
    items, texts = (
        [rng.choices("ab", k=rng.randint(13, max_words)) for _ in range(6)]
        for max_words in (50, 120)
    )

    def find_longest_run(text, item, offset):
        aligned_positions = range(
            max(offset, 0), min(len(text), offset + len(item)) + 1
        )
        runs = [
            (end - start, -start) for start, end in combinations(aligned_positions, 2)
        ]
        mismatches = [i for i in aligned_positions[:-1] if text[i] != item[i - offset]]
        return max(
            (
                run
                for run in runs
                if sum(0 <= i + run[1] < run[0] for i in mismatches) <= 2
            ),
            default=(0, 0),
        )

    expected = [
        (doc_id, item_id, -run[1], run[0])
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for offset in range(-len(item), len(text))
        if (run := find_longest_run(text, item, offset))[0] >= 13
    ]
    docs, items = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    overlaps_df = SpacedSeeds().overlaps(
        create_documents_df(spark, docs), create_benchmark_df(spark, items)
    )
    assert expected and collect_sorted_tuples(
        overlaps_df, "doc_id", "item_id", "start", "n_words"
    ) == sorted(expected)


@pytest.mark.parametrize("broadcast_seeds", [0, 1000])
def test_overlap_extends_beyond_seed_hit_but_not_across_gap(spark, broadcast_seeds):
    item = generate_text("item", 300)
    substitutions = {
        1: [],
        2: range(40, 200),
        3: [*range(100, 180), 20, 250],
        4: range(0, 300, 50),
    }
    rows = [
        (doc_id, f"{generate_text(doc_id, 7)} {replace_words(item, positions)}")
        for doc_id, positions in substitutions.items()
    ]
    seeds = SpacedSeeds(broadcast_seeds=broadcast_seeds)
    overlaps_df = seeds.overlaps(
        create_documents_df(spark, rows * 2), create_benchmark_df(spark, [(1, item)])
    )
    assert collect_sorted_tuples(overlaps_df, "doc_id", "start", "n_words") == [
        (1, 7, 300),
        (2, 205, 102),
        (3, 186, 121),
        (4, 8, 149),
    ]


def test_scans_corpus_once_without_shuffling_text(spark, corpus_dir, in_many_parts):
    documents_df, benchmark_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(SpacedSeeds().overlaps(documents_df, benchmark_df))
    plan_above_scan = plan[: plan.index("documents.parquet")]
    assert plan.count("documents.parquet") == 1
    assert plan_above_scan.rindex("Exchange") < plan_above_scan.rindex(
        "BroadcastHashJoin"
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text = generate_text("long", 30)
    short_text = generate_text("short", 8)
    items = [
        (1, long_text),
        (1, long_text),
        (2, short_text),
        (3, "a text"),
        (4, None),
        (5, ""),
        (None, generate_text("unnamed", 15)),
    ]
    contaminated = {
        (1, f"{generate_text(1, 50_000)} {long_text}"): ([1], 30),
        (2, long_text.replace("a", "A").replace(" ", ",\n ") + f" ({short_text})"): (
            [1, 2],
            30,
        ),
        (None, " ".join(long_text.split()[5:19])): ([1], 14),
        (9009, generate_text("unnamed", 15)): ([], 15),
    }
    clean_rows = [
        (3, replace_words(short_text, [7])),
        (4, " ".join(long_text.split()[:12])),
        *EDGE_CASE_ROWS,
    ]
    rows = [*contaminated, *contaminated, *clean_rows]
    expected = [
        (row[0], row in contaminated, *contaminated.get(row, ([], 0))) for row in rows
    ]
    assert collect_sorted_tuples(
        SpacedSeeds().report(
            create_documents_df(spark, rows), create_benchmark_df(spark, items)
        )
    ) == sort_rows(expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        SpacedSeeds()
        .report(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, generate_text(1, 20))]),
        )
        .count()
        == 0
    )
    report_df = SpacedSeeds().report(
        create_documents_df(spark, [(1, generate_text(1, 20))]),
        create_benchmark_df(spark, []),
    )
    assert collect_sorted_tuples(report_df) == [(1, False, [], 0)]


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("111111",))
