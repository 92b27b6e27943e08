"""Tests for the Jaccard similarity join and its connected components, checked against an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from coursemart.llm import components
from coursemart.llm.buckets import SetSimilarityJoin, JaccardThreshold
from coursemart.llm.jaccard_join import JaccardJoin, prefix_signatures
from coursemart.llm.scratch import staging
from coursemart.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    find_connected_components,
    sort_rows,
    lowercase_ascii,
    generate_text,
    find_similar_pairs,
    split_words,
)
from tests.support import collect_sorted_tuples


def shingles(text):
    words = split_words(lowercase_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def make_near_duplicate_rows():
    """Build near-duplicates of varying similarity, a transitive chain, texts sharing a passage, and threshold cases."""
    texts = [
        apply_random_edits(generate_text(size, size), variant, variant % 5)
        for size in (8, 30, 70, 140)
        for variant in range(35)
    ]
    chain_words = generate_text("chain", 200).split()
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 100, 7)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(seed, seed % 14)}"
        for seed in range(1000, 1030)
    ]
    texts += [
        generate_text("edge", 54),
        generate_text("edge", 44),
        generate_text("below", 54),
        generate_text("below", 43),
    ]
    texts += [
        generate_text("long", 20_000),
        apply_random_edits(generate_text("long", 20_000), 1, 100).upper(),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("class_limits", [(16, 16_384), (2, 8)])
def test_components_match_brute_force(spark, in_many_parts, class_limits):
    rows = make_near_duplicate_rows() + EDGE_CASE_ROWS
    shingle_sets = [shingles(text) for _, text in rows]
    expected = [
        (
            doc_id,
            len(doc_shingles),
            min(
                (rows[i][0] for i in component if rows[i][0] is not None), default=None
            ),
            len(component),
        )
        for (doc_id, _), doc_shingles, component in zip(
            rows,
            shingle_sets,
            find_connected_components(len(rows), find_similar_pairs(shingle_sets)),
            strict=True,
        )
    ]
    components_df = JaccardJoin(class_limits=class_limits).components(
        create_documents_df(spark, rows)
    )
    assert collect_sorted_tuples(
        components_df, "doc_id", "n_shingles", "component_id", "component_size"
    ) == sort_rows(expected)


def test_links_between_distinct_texts_match_brute_force_at_custom_threshold(
    spark, in_many_parts
):
    rows = make_near_duplicate_rows()
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    ids = list(first_id_by_text.values())
    expected = [
        sorted((ids[a], ids[b]))
        for a, b in find_similar_pairs(
            list(map(shingles, first_id_by_text)), percent=60
        )
    ]
    links_df, membership_df = JaccardJoin(similarity=0.6, class_limits=(3, 20)).links(
        create_documents_df(spark, rows)
    )
    assert sorted(map(sorted, collect_sorted_tuples(links_df))) == sorted(expected)
    assert collect_sorted_tuples(membership_df) == [
        (doc_id, first_id_by_text[text]) for doc_id, text in rows
    ]


def test_avoids_pairwise_comparison_of_near_duplicates_and_templated_texts(
    spark, monkeypatch
):
    def spy_pairs_across_roots(join, entries):
        root_counts.append(entries.select("root").distinct().count())
        return pairs_across_roots(join, entries)

    root_counts = []
    pairs_across_roots = SetSimilarityJoin._pairs_across_roots
    monkeypatch.setattr(
        SetSimilarityJoin, "_pairs_across_roots", spy_pairs_across_roots
    )
    rows = [
        (
            n,
            f"{generate_text(f'template {n % 2}', 100)} {generate_text(n, 2 if n % 2 else 18)}",
        )
        for n in range(1000)
    ]
    components_df = JaccardJoin().components(create_documents_df(spark, rows))
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == [
        (n, 1 if n % 2 else n) for n in range(1000)
    ]
    assert root_counts == [1]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("similarity", [0.3, 0.8, 1])
def test_similar_sets_share_a_signature_whose_bound_covers_their_overlap(similarity):
    rng = random.Random(1)
    threshold = JaccardThreshold.of(similarity)
    for _ in range(60):
        tokens = [rng.getrandbits(64) for _ in range(rng.randint(1, 150))]
        classes = sorted(
            rng.choices(
                [1, 2, 3, 4], [rng.random() ** 3 for _ in range(4)], k=len(tokens)
            )
        )
        subsets = [
            [i for i in range(len(tokens)) if rng.random() < similarity**0.5] or [0]
            for _ in range(8)
        ]
        sets_with_signatures = [
            (
                set(subset),
                prefix_signatures(
                    [tokens[i] for i in subset],
                    [classes[i] for i in subset],
                    len(subset),
                    threshold,
                ),
            )
            for subset in subsets
        ]
        for (set_a, signatures_a), (set_b, signatures_b) in combinations(
            sets_with_signatures, 2
        ):
            if threshold.met(len(set_a & set_b), len(set_a) + len(set_b)):
                assert max(
                    min(signatures_a[key], signatures_b[key])
                    for key in signatures_a.keys() & signatures_b
                ) >= len(set_a & set_b)


def test_signature_count_is_linear_in_number_of_frequent_tokens():
    rng = random.Random(2)
    tokens = [rng.getrandbits(64) for _ in range(20_000)]
    assert len(
        prefix_signatures(
            tokens, [2] * len(tokens), len(tokens), JaccardThreshold.of(0.8)
        )
    ) < 2 * len(tokens)


@pytest.mark.parametrize("links_in_memory", [10, 1000])
def test_union_find_merges_trees_across_partitions(
    spark, in_many_parts, as_if_large, monkeypatch, links_in_memory
):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", links_in_memory)
    nodes = random.Random(3).sample(range(-500, 500), 300)
    chain, star = nodes[:40], nodes[40:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], node) for node in star)]
    with staging(spark, "test") as stage:
        actual = collect_sorted_tuples(
            components.connected_components(
                create_small_df(spark, edges, "a long, b long"), stage
            )
        )
    assert actual == sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )
