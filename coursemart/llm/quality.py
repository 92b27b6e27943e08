"""A weakly supervised quality classifier that needs no labelled data.

1. Overlapping heuristic labelling functions vote on every document, and the vote patterns are counted.
2. Expectation-maximisation on these counts estimates the accuracy of each labelling function.
3. A linear classifier on hashed features is trained on the posterior labels of a bounded sample. It then scores every
   document, including those on which the labelling functions abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.llm.arrays import (
    ROW_BYTES,
    counts_to_offsets,
    mix64,
    sum_runs,
    split_batches,
    slice_texts,
)
from coursemart.llm.groups import select_id_and_text
from coursemart.llm.labellers import LABELLERS, LabelModel, WordFeatures, sigmoid
from coursemart.llm.optimiser import Adam

MIN_QUALITY_SCORE = 0.5

_FEATURE_BITS = 16
_SHAPE_BITS = 11
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-5
_PLACE_VALUES = 3 ** np.arange(len(LABELLERS))


def _extract_features(word_features: WordFeatures) -> list[np.ndarray]:
    """Return three hashed features per word: the word, its shape, and the shape bigram with the previous word.

    A shape encodes the character classes of a word's first and last bytes, and whether it repeats either of the two
    preceding words.
    """
    shapes = (
        word_features.first.astype(np.uint16) << 8
        | word_features.second_last << 5
        | word_features.last << 2
    )
    shapes |= (word_features.hashes == word_features.previous).view(np.uint8) << 1 | (
        word_features.hashes == word_features.earlier
    )
    shapes = shapes.astype(np.uint64)
    bigrams = (word_features.before(shapes + 1) + 1) << _SHAPE_BITS | shapes
    return [
        (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
        for hashes in (word_features.hashes, mix64(shapes), mix64(bigrams))
    ]


def _count_vote_patterns(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the distinct vote patterns (at most 3 ** labellers), their counts, and the corpus size in bytes."""

    def encode_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            patterns = WordFeatures.of(batch["text"]).votes() @ _PLACE_VALUES
            yield pa.record_batch({"pattern": patterns, "size": batch["size"]})

    votes_df = texts.select("text", F.octet_length("text").alias("size")).mapInArrow(
        encode_votes, "pattern long, size int"
    )
    totals = (
        votes_df.groupBy("pattern")
        .agg(F.count("*"), F.sum(F.col("size") + ROW_BYTES))
        .collect()
    )
    patterns, counts, sizes = (
        np.array(sorted(map(tuple, totals)), np.int64).reshape(-1, 3).T
    )
    return patterns[:, None] // _PLACE_VALUES % 3, counts, int(sizes.sum())


def _sample_training_examples(
    texts: DataFrame, label_model: LabelModel, limit: int
) -> pa.Table:
    """Collect training examples for the `limit` texts with the lowest `draw`.

    Each has a posterior `label` and a sparse vector (`features`, `values`) normalised by word count.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            word_features = WordFeatures.of(batch["text"])
            rows = (
                np.repeat(np.arange(len(batch)), word_features.words.counts)
                << _FEATURE_BITS
            )
            cells, counts = np.unique(
                np.concatenate(
                    [rows | indices for indices in _extract_features(word_features)]
                ),
                return_counts=True,
            )
            rows, features = np.divmod(cells, 1 << _FEATURE_BITS)
            offsets = counts_to_offsets(np.bincount(rows, minlength=len(batch)))
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": label_model.posterior(word_features.votes()),
                    "features": pa.ListArray.from_arrays(
                        offsets, features.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(
                        offsets,
                        (counts / word_features.words.counts[rows]).astype(np.float32),
                    ),
                }
            )

    schema = "draw double, label double, features array<int>, values array<float>"
    return (
        texts.mapInArrow(build_examples, schema).orderBy("draw").limit(limit).toArrow()
    )


def _fit_weights(examples: pa.Table, bias: float) -> np.ndarray:
    """Fit logistic regression weights on soft labels."""
    weights = np.zeros(1 << _FEATURE_BITS)
    if not len(examples):
        return weights
    vectors = examples["features"].combine_chunks()
    labels = examples["label"].to_numpy()
    features = vectors.flatten().to_numpy().astype(np.intp)
    offsets = vectors.offsets.to_numpy()
    values = examples["values"].combine_chunks().flatten().to_numpy()
    optimiser = Adam([weights], _LEARNING_RATE, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        errors = (
            sigmoid(bias + sum_runs(weights[features] * values, offsets, np.float64))
            - labels
        )
        gradient = np.bincount(
            features, np.repeat(errors, np.diff(offsets)) * values, len(weights)
        )
        optimiser.step([gradient / len(labels) + _WEIGHT_DECAY * weights])
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A label model and the classifier trained on its labels, whose weights (0.5 MB) ship in the task closure.

    Texts are never truncated. Null or blank texts score 0 and are excluded from training. Scores depend only on the
    text: ids pass through even if null, duplicate rows get the same score, and other columns are ignored. Empty input
    gives an empty result, and a model fitted on it keeps every text with at least one word.
    """

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @staticmethod
    def fit(
        docs: DataFrame, sample_rows: int = 5000, sample_bytes: int = 32 << 20
    ) -> QualityModel:
        """Fit the label model on all documents, and the classifier on a hash-based sample.

        The sample has at most `sample_rows` documents, or fewer if that many would exceed `sample_bytes` of text.
        """
        texts = select_id_and_text(docs).filter(F.col("text").rlike(r"\S"))
        votes, counts, n_bytes = _count_vote_patterns(texts)
        label_model = LabelModel.fit(votes, counts)
        sample_fraction = min(
            sample_rows / max(counts.sum(), 1), sample_bytes / max(n_bytes, 1)
        )
        uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / (
            1 << 53
        )
        sample = texts.select("text", uniform_hash.alias("draw")).filter(
            F.col("draw") < float(sample_fraction)
        )
        bias = float(np.log(label_model.good_share / (1 - label_model.good_share)))
        return QualityModel(
            label_model,
            _fit_weights(
                _sample_training_examples(sample, label_model, sample_rows), bias
            ),
            bias,
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            scores = [np.zeros(0)]
            for row_slice in slice_texts(texts):
                word_features = WordFeatures.of(texts[row_slice])
                sums = sum_runs(
                    sum(
                        weights[indices] for indices in _extract_features(word_features)
                    ),
                    word_features.words.bounds,
                    np.float64,
                )
                scores.append(
                    sigmoid(bias + sums / np.maximum(word_features.words.counts, 1))
                    * (word_features.words.counts > 0)
                )
            return pa.array(np.concatenate(scores))

        return score_quality(text.cast("string"))

    def classify(
        self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Return `doc_id`, `quality_score` and `keep` for each row. `keep` is true for scores of at least `min_score`."""
        scored_df = select_id_and_text(docs).select(
            "doc_id", self.score(F.col("text")).alias("quality_score")
        )
        return scored_df.withColumn("keep", F.col("quality_score") >= min_score)
