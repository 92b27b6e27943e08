"""Language identification with a byte-level bidirectional recurrent network.

Each text is processed in full, in consecutive windows. The network predicts language probabilities for every byte, and
these are averaged over the document. It is trained on a bounded sample and has roughly ten thousand weights, which are
shipped in the task closure, so inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from coursemart.llm.arrays import (
    counts_to_offsets,
    flatten_utf8,
    find_run_offsets,
    sum_runs,
    split_batches,
    expand_runs,
)
from coursemart.llm.groups import select_id_and_text
from coursemart.llm.gru import PADDING, BidirectionalGRU

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_WINDOW_BYTES = 64
_EXCERPT_BYTES = 512
_TRAINING_BATCH_SIZE = 64
_INFERENCE_BATCH_SIZE = 1024


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _sample_excerpts(labelled_df: DataFrame, samples_per_language: int) -> list[Row]:
    """Sample up to `samples_per_language` distinct excerpts per language, taking those with the lowest hashes.

    Each text contributes one candidate excerpt, starting at a pseudo-random offset.
    """
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    texts_df = texts_df.filter(F.isnotnull("lang") & _has_letter())
    start = F.pmod(
        F.xxhash64("text"),
        F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(0)) + 1,
    ).cast("int")
    excerpt = F.substring(F.col("text").cast("binary"), start + 1, _EXCERPT_BYTES)
    excerpts_df = texts_df.select(
        "lang",
        excerpt.alias("excerpt"),
        (F.xxhash64(excerpt) / 2.0**64 + 0.5).alias("draw"),
    )
    lang_counts = (
        excerpts_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    # Pre-filter to about twice the sample size, so window partitions stay small even for very common languages.
    lang_count = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    ).cast("map<string, long>")[F.col("lang")]
    sampled_df = excerpts_df.filter(
        F.col("draw") * lang_count <= 2 * samples_per_language
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    return sorted(
        sampled_df.select("lang", rank.alias("rank"), "excerpt")
        .filter(F.col("rank") <= samples_per_language)
        .collect()
    )


def _iter_training_batches(
    excerpts: list[bytes], label_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield class-balanced batches of random windows, about a quarter of which are truncated.

    `excerpts` must be sorted by label.
    """
    data, offsets = flatten_utf8(pa.array(excerpts, pa.binary()))
    while True:
        labels = rng.integers(len(label_counts), size=_TRAINING_BATCH_SIZE)
        rows = counts_to_offsets(label_counts)[labels] + rng.integers(
            label_counts[labels]
        )
        target_lengths = np.minimum(
            rng.integers(4, 4 * _WINDOW_BYTES, _TRAINING_BATCH_SIZE), _WINDOW_BYTES
        )
        lengths = np.minimum(target_lengths, offsets[rows + 1] - offsets[rows])
        yield _windows(
            data, rng.integers(offsets[rows], offsets[rows + 1] - lengths + 1), lengths
        ), labels


def _windows(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    positions = np.arange(_WINDOW_BYTES)[:, None]
    return np.where(
        positions < lengths,
        data.take(starts + positions, mode="clip"),
        np.int16(PADDING),
    )


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language classifier and its language labels.

    Texts are never truncated. A text that is null or contains no letters is labelled `und`, as is every text if the
    model has no languages. Ties are broken by language name. Predictions depend only on the text: ids (including nulls)
    are passed through, duplicate rows get the same result, and other columns are ignored. Empty input returns an empty
    result.
    """

    languages: tuple[str, ...]
    network: BidirectionalGRU

    @staticmethod
    def fit(
        labelled_df: DataFrame,
        samples_per_language: int = 1000,
        units: int = 16,
        n_steps: int = 160,
        seed: int = 0,
    ) -> LanguageIdModel:
        """Train on the `text` and `lang` columns, skipping rows with a null language or no letters.

        The training sample is capped at `samples_per_language` excerpts of 512 bytes per language, for at most
        `MAX_LANGUAGES` languages. Increase `units` and `n_steps` when training on many languages.
        """
        sample = _sample_excerpts(labelled_df, samples_per_language)
        rng = np.random.default_rng(seed)
        offsets = find_run_offsets(np.array([row.lang for row in sample], object))
        languages = tuple(sample[start].lang for start in offsets[:-1])
        network = BidirectionalGRU.initial(units, max(len(languages), 1), rng)
        if len(languages) > 1:
            network.train(
                _iter_training_batches(
                    [row.excerpt for row in sample], np.diff(offsets), rng
                ),
                n_steps,
            )
        return LanguageIdModel(languages, network)

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Predict the language of each row, returning `doc_id`, `lang_pred` and `score`.

        `score` is the predicted language's mean probability over all bytes, or 0 for `und`.
        """

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, 1 << 20):
                data, offsets = flatten_utf8(batch["text"])
                window_sums = [np.zeros((0, len(self.languages) or 1))]
                window_sums += [
                    probs.sum(axis=0).T for _, probs in self._label_bytes(data, offsets)
                ]
                sizes = np.diff(offsets)
                doc_sums = sum_runs(
                    np.concatenate(window_sums),
                    counts_to_offsets(-(-sizes // _WINDOW_BYTES)),
                    np.float64,
                )
                labels = np.where(
                    sizes > 0, doc_sums.argmax(axis=1), len(self.languages)
                )
                scores = np.minimum(
                    doc_sums.max(axis=1) / np.maximum(sizes, 1), 1
                ).round(5)
                predictions = pa.array([*self.languages, UNDETERMINED]).take(labels)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": predictions,
                        "score": scores,
                    }
                )

        return self._readable(docs_df).mapInArrow(
            predict_batches, "doc_id long, lang_pred string, score double"
        )

    def spans(self, docs_df: DataFrame) -> DataFrame:
        """Split each text into contiguous byte spans with the same predicted language.

        Returns `doc_id`, `start`, `end` and `lang` for each span. Texts labelled `und` produce no spans.
        """

        def extract_spans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                data, offsets = flatten_utf8(batch["text"])
                label_chunks = [
                    probs.argmax(axis=1).T[mask.T]
                    for mask, probs in self._label_bytes(data, offsets)
                ]
                labels, (doc_indices, positions) = np.concatenate(
                    label_chunks
                ), expand_runs(np.diff(offsets))
                span_offsets = find_run_offsets(doc_indices, labels)
                span_starts = span_offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_indices[span_starts]),
                        "start": positions[span_starts],
                        "end": positions[span_starts] + np.diff(span_offsets),
                        "lang": pa.array(self.languages).take(labels[span_starts]),
                    }
                )

        classifiable_df = self._readable(docs_df).filter("text IS NOT NULL")
        return classifiable_df.mapInArrow(
            extract_spans, "doc_id long, start long, end long, lang string"
        )

    def _readable(self, docs_df: DataFrame) -> DataFrame:
        """Select `doc_id` and `text`, setting the text to null where its language cannot be determined."""
        return select_id_and_text(docs_df).withColumn(
            "text", F.when(_has_letter() & F.lit(bool(self.languages)), F.col("text"))
        )

    def _label_bytes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the non-padding mask and per-byte language probabilities for each batch of text windows."""
        doc_indices, window_indices = expand_runs(-(-np.diff(offsets) // _WINDOW_BYTES))
        starts = offsets[doc_indices] + window_indices * _WINDOW_BYTES
        lengths = offsets[doc_indices + 1] - starts
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = _windows(data, starts[batch_slice], lengths[batch_slice])
            yield windows != PADDING, self.network.probabilities(windows)
