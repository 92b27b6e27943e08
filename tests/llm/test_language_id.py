"""Tests for the language ID model: GRU gradients and accuracy on held-out documents."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemart.llm import jobs
from coursemart.llm.gru import PADDING, GRUDirection, BidirectionalGRU
from coursemart.llm.language_id import LanguageIdModel
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on two synthetic languages, plus unusable rows with a null label or text."""
    labelled_df = create_documents_df(
        spark,
        [(0, "kala ala laka " * 20), (1, "zöör özö rözz " * 20), (2, "ala"), (3, None)],
    )
    return LanguageIdModel.fit(
        labelled_df.withColumn("lang", F.expr("array('ka', 'zo', NULL, 'xx')[doc_id]")),
        n_steps=40,
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    directions = (GRUDirection.initial(3, 2, rng) for _ in range(2))
    return BidirectionalGRU(
        *(
            GRUDirection(
                *(weights.astype(np.float64) for weights in astuple(direction))
            )
            for direction in directions
        )
    )


def test_backpropagation_matches_finite_differences(network):
    windows = np.array([[1, 2, 1, 0, 2], [2, 0, 1, PADDING, PADDING]]).T
    labels = np.array([0, 1])
    _, gradients = network.loss_and_gradients(windows, labels)
    for weights, gradient in zip(network.weights, gradients, strict=True):
        perturbation = 1e-6 * np.random.default_rng(1).normal(size=weights.shape)
        weights += perturbation
        loss_plus, _ = network.loss_and_gradients(windows, labels)
        weights -= 2 * perturbation
        loss_minus, _ = network.loss_and_gradients(windows, labels)
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, perturbation), rel=1e-5
        )


def test_network_ignores_padding_and_uses_backward_context(network):
    unpadded = network.probabilities(np.array([[5, 6, 7], [5, 6, 8]]).T)
    padded = network.probabilities(np.array([[5, 6, 7, PADDING], [5, 6, 8, PADDING]]).T)
    assert np.allclose(padded[:3], unpadded) and not padded[3].any()
    assert unpadded[0, 0, 0] != unpadded[0, 0, 1]


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs_df = jobs.read_table(spark, corpus_dir, "documents")
    corrupted_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 'leak', lang)")
    docs_df.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_sorted_tuples(
        jobs.languages(spark, str(tmp_path)).filter("held_out").join(docs_df, "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        len(rows) > 150
        and np.mean([lang == predicted for lang, predicted in rows]) >= 0.97
    )


def test_edge_case_rows_get_known_language_or_undetermined(spark, model):
    rows = [(1, "12 + 3 = 15?"), (2, "ala " * 10 + "özö " * 300_000), *EDGE_CASE_ROWS]
    predictions = collect_sorted_tuples(model.predict(create_documents_df(spark, rows)))
    assert model.languages == ("ka", "zo") and len(predictions) == len(rows)
    assert [doc_id for doc_id, *rest in predictions if rest == ["und", 0]] == [
        None,
        1,
        9001,
        9002,
        9003,
    ]
    assert all(0.5 <= score <= 1 for _, lang, score in predictions if lang != "und")
    assert [lang for doc_id, lang, _ in predictions if doc_id == 2] == ["zo"]


def test_spans_cover_every_byte_of_mixed_language_text(spark, model):
    first, second = collect_sorted_tuples(
        model.spans(
            create_documents_df(spark, [(1, "ala " * 32 + "rözz " * 32), (2, None)])
        )
    )
    assert (first, second) == ((1, 0, 128, "ka"), (1, 128, 320, "zo"))


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_df = create_documents_df(spark, []).withColumn("lang", F.lit("ka"))
    assert collect_sorted_tuples(
        LanguageIdModel.fit(empty_df).predict(create_documents_df(spark, [(1, "ala")]))
    ) == [(1, "und", 0)]
    assert model.predict(empty_df).count() == 0
