"""Tests for the label model on votes of known accuracy, and for the classifier against labels unseen in training."""

import numpy as np
import pytest

from coursemart.llm import jobs
from coursemart.llm.labellers import ABSTAIN, LabelModel
from coursemart.llm.quality import QualityModel
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def labelled(spark, corpus_dir):
    return jobs.read_table(spark, corpus_dir, "documents").join(
        jobs.read_table(spark, corpus_dir, "labels"), "doc_id"
    )


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_bad = np.array([0.9, 0.5, 0.7, 0.3, 0.8])
    accuracy_on_good = np.array([0.95, 0.99, 0.7, 0.9, 0.85])
    is_good = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(rng.random(is_correct.shape) < 0.2, ABSTAIN, is_correct == is_good)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)


def test_keeps_high_quality_and_rejects_low_quality_documents(
    spark, corpus_dir, labelled
):
    rows = collect_sorted_tuples(
        jobs.quality_scores(spark, corpus_dir).join(labelled, "doc_id"),
        "quality",
        "keep",
    )
    assert np.mean([keep for quality, keep in rows if quality == 1]) >= 0.99
    assert np.mean([keep for quality, keep in rows if quality == 0]) <= 0.05


@pytest.mark.parametrize("quality", [0, 1])
def test_single_class_corpus_is_not_split(labelled, quality):
    docs_df = labelled.filter(f"quality = {quality}")
    keep_flags = [
        keep
        for (keep,) in collect_sorted_tuples(
            QualityModel.fit(docs_df, sample_rows=200).classify(docs_df), "keep"
        )
    ]
    assert np.mean(keep_flags) == pytest.approx(quality, abs=0.05)


def test_scores_edge_case_rows_and_rejects_rows_without_words(spark, labelled):
    edge_case_df = create_documents_df(
        spark, [(1, "BUY!! " * 200_000), *EDGE_CASE_ROWS]
    )
    actual = collect_sorted_tuples(
        QualityModel.fit(
            edge_case_df.unionByName(labelled, allowMissingColumns=True)
        ).classify(edge_case_df)
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score, _ in actual
    )
    assert [doc_id for doc_id, score, _ in actual if score == 0] == [
        None,
        9001,
        9002,
        9003,
    ]
    assert [keep for doc_id, _, keep in actual if doc_id in (1, 9001, 9008)] == [
        False,
        False,
        True,
        True,
    ]


def test_model_fit_on_empty_input_keeps_documents_with_words(spark):
    model = QualityModel.fit(create_documents_df(spark, []))
    assert model.classify(create_documents_df(spark, [])).count() == 0
    assert collect_sorted_tuples(
        model.classify(create_documents_df(spark, [(1, "word"), (2, "")])),
        "doc_id",
        "keep",
    ) == [(1, True), (2, False)]
