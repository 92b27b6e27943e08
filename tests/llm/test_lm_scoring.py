"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from coursemart.llm import tally
from coursemart.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    lowercase_ascii,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_tuples


def generate_documents(seed, sizes):
    rng = random.Random(seed)
    return [
        (doc_id, " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(size)))
        for doc_id, size in enumerate(sizes)
    ]


def count_ngrams(text, order):
    words = split_words(lowercase_ascii(text))
    longest_ngrams = (tuple(words[i : i + order]) for i in range(len(words)))
    return Counter(ngram[:n] for ngram in longest_ngrams for n in range(len(ngram) + 1))


def compute_reference_scores(rows, corpus, order):
    counts = sum((count_ngrams(text, order) for _, text in corpus or rows), Counter())

    def score_ngram(ngram, excluded_counts):
        ngram_count, context_count = (
            counts[key] - excluded_counts[key] for key in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return (ngram_count + 1) / (context_count + 1)
        return (
            ngram_count / context_count
            if ngram_count
            else 0.4 * score_ngram(ngram[1:], excluded_counts)
        )

    for doc_id, text in rows:
        words, excluded_counts = split_words(lowercase_ascii(text)), (
            Counter() if corpus else count_ngrams(text, order)
        )
        ends = range(1, len(words) + 1)
        log_score = sum(
            math.log10(
                score_ngram(tuple(words[max(end - order, 0) : end]), excluded_counts)
            )
            for end in ends
        )
        yield doc_id, len(words), sum(
            counts[word,] == excluded_counts[word,] for word in words
        ), log_score


@pytest.mark.parametrize(
    ("order", "corpus"),
    [(3, None), (5, None), (1, None), (3, generate_documents(1, [200] * 9))],
)
def test_scores_match_reference(spark, in_many_parts, order, corpus):
    rows = generate_documents(0, [*range(40), 30_000]) + EDGE_CASE_ROWS
    scored_df = score_documents(
        create_documents_df(spark, rows),
        corpus and create_documents_df(spark, corpus),
        order,
    )
    actual = collect_sorted_tuples(scored_df.drop("perplexity"))
    expected = sort_rows(compute_reference_scores(rows, corpus, order))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_counts_and_scores_every_duplicate_in_skewed_input(spark, in_many_parts):
    rows = generate_documents(3, [50] * 20)
    rows += rows[:1] * 301 + [(None, None)] * 400
    actual = collect_sorted_tuples(score_documents(create_documents_df(spark, rows)))
    expected = sort_rows(compute_reference_scores(rows, None, 3))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_relay_shuffles_do_not_change_scores(spark, in_many_parts, monkeypatch):
    docs_df = create_documents_df(spark, generate_documents(2, [600] * 120))
    expected = collect_sorted_tuples(score_documents(docs_df))
    monkeypatch.setattr(tally, "FAN_OUT_BITS", 1)
    relayed_df = score_documents(docs_df)
    assert (
        collect_sorted_tuples(relayed_df) == expected
        and get_physical_plan(relayed_df).count("hashpartitioning(relay") >= 2
    )


def test_scores_match_hand_computed_example(spark):
    actual = collect_sorted_tuples(
        score_documents(
            create_documents_df(spark, [(1, "A b z"), (2, None)]),
            create_documents_df(spark, [(7, "a b c a")]),
        )
    )
    likelihood = 3 / 5 * (1 / 2) * (0.4 * 0.4 * 1 / 5)
    assert actual[0] == pytest.approx(
        (1, 3, 1, math.log10(likelihood), likelihood ** (-1 / 3))
    )
    assert actual[1] == (2, 0, 0, 0, None)


def test_handles_empty_input_or_empty_corpus(spark):
    assert score_documents(create_documents_df(spark, [])).count() == 0
    assert collect_sorted_tuples(
        score_documents(
            create_documents_df(spark, [(1, "a b")]), create_documents_df(spark, [])
        ),
        "n_unseen",
    ) == [(2,)]
