"""Heuristic labelling functions that vote on whether a text is prose, and a label model that learns their accuracy."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coursemart.llm.arrays import (
    TokenizedTexts,
    combine_hashes,
    find_run_offsets,
    sum_runs,
    stable_argsort,
)

BAD, GOOD, ABSTAIN = range(3)

# Byte classes. Every byte of a non-ASCII character is treated as a lowercase letter.
SMALL, CAPITAL, DIGIT, STOP, PAUSE, SYMBOL, BLANK = range(7)
_CHARS_BY_CLASS = {
    SMALL: string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    CAPITAL: string.ascii_uppercase,
    DIGIT: string.digits,
    STOP: ".?!",
    PAUSE: ",;:'\"()-",
    BLANK: string.whitespace,
}
_BYTE_CLASSES = np.uint8(
    [
        next(
            (
                byte_class
                for byte_class in _CHARS_BY_CLASS
                if chr(byte) in _CHARS_BY_CLASS[byte_class]
            ),
            SYMBOL,
        )
        for byte in range(256)
    ]
)

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = """
    the of and to a in is that it for was on with as
    der die das und den von zu mit ist ein eine nicht im dem
    de la le les des et un une du en est que pour dans
    el los las y del por con se para una al no
"""


@dataclass(frozen=True)
class Labeller:
    """Votes on the fraction of a text's words with `trait`, abstaining between the `good` and `bad` thresholds."""

    trait: str
    good: float
    bad: float
    least_words: int

    def votes(self, fractions: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        severity = (fractions - self.good) / (self.bad - self.good)
        return np.select(
            [n_words < self.least_words, severity >= 1, severity <= 0],
            [ABSTAIN, BAD, GOOD],
            ABSTAIN,
        )


LABELLERS = (
    Labeller("symbols", good=0.1, bad=0.25, least_words=8),
    Labeller("piled_punctuation", good=0.1, bad=0.25, least_words=4),
    Labeller("shouted", good=0.15, bad=0.35, least_words=4),
    Labeller("no_letters", good=0.15, bad=0.3, least_words=8),
    Labeller("echo", good=0.12, bad=0.3, least_words=8),
    Labeller("repeated_phrase", good=0.3, bad=0.55, least_words=20),
    Labeller("plain", good=0.75, bad=0.65, least_words=8),
    Labeller("flowing", good=0.5, bad=0.4, least_words=8),
    Labeller("fresh_prose", good=0.35, bad=0.2, least_words=12),
    Labeller("sentence_break", good=0.02, bad=0.008, least_words=60),
    Labeller("function_word", good=0.1, bad=0.05, least_words=40),
)


def _previous_word_values(values: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[words.bounds[:-1][words.counts > 0]] = 0
    return shifted


@dataclass(frozen=True)
class WordFeatures:
    """Per-word features for the labellers and scorer: byte classes, and hashes of the word and the two before it."""

    words: TokenizedTexts
    first: np.ndarray
    second_last: np.ndarray
    last: np.ndarray
    hashes: np.ndarray
    previous: np.ndarray
    earlier: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> WordFeatures:
        words = TokenizedTexts.of(texts)
        first, second_last, last = (
            _BYTE_CLASSES[words.data[offsets]]
            for offsets in (words.starts, words.ends - 2, words.ends - 1)
        )
        hashes = words.hashes()
        prev_hashes = _previous_word_values(hashes, words)
        return WordFeatures(
            words,
            first,
            second_last,
            last,
            hashes,
            prev_hashes,
            _previous_word_values(prev_hashes, words),
        )

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word, using 0 for the first word of each text."""
        return _previous_word_values(values, self.words)

    def traits(self) -> dict[str, np.ndarray]:
        first = self.first
        second_last = self.second_last
        last = self.last
        is_uppercase = (first == CAPITAL) & (
            _BYTE_CLASSES[self.words.data[self.words.starts + 1]] == CAPITAL
        )
        has_valid_ending = (last <= CAPITAL) | (
            ((last == STOP) | (last == PAUSE)) & (second_last <= CAPITAL)
        )
        is_well_formed = (first <= CAPITAL) & has_valid_ending & ~is_uppercase
        is_fluent = (
            is_well_formed
            & self.before(is_well_formed)
            & (self.hashes != self.previous)
        )
        is_repeated = self._ends_repeated_phrase()
        stopword_hashes = np.sort(
            TokenizedTexts.of(pa.array([_FUNCTION_WORDS])).hashes()
        )
        return {
            "symbols": (first == SYMBOL) | (last == SYMBOL),
            "piled_punctuation": (last >= STOP)
            & (second_last >= STOP)
            & (second_last != BLANK),
            "shouted": is_uppercase,
            "no_letters": (first > CAPITAL) & (last > CAPITAL),
            "echo": (self.hashes == self.previous) | (self.hashes == self.earlier),
            "repeated_phrase": is_repeated,
            "plain": is_well_formed,
            "flowing": is_fluent,
            "fresh_prose": is_fluent & self.before(is_fluent) & ~is_repeated,
            "sentence_break": is_fluent & (self.before(last) == STOP),
            "function_word": is_fluent
            & (
                stopword_hashes.take(
                    np.searchsorted(stopword_hashes, self.hashes), mode="clip"
                )
                == self.hashes
            ),
        }

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one row per text and one column per labeller."""
        traits, counts = self.traits(), self.words.counts
        fractions = {
            name: sum_runs(mask, self.words.bounds) / np.maximum(counts, 1)
            for name, mask in traits.items()
        }
        return np.column_stack(
            [
                labeller.votes(fractions[labeller.trait], counts)
                for labeller in LABELLERS
            ]
        )

    def _ends_repeated_phrase(self) -> np.ndarray:
        """Flag words that end a trigram seen earlier in the same text."""
        text_indices = np.repeat(
            np.arange(len(self.words.counts), dtype=np.uint64), self.words.counts
        )
        order, trigrams = stable_argsort(
            combine_hashes(
                combine_hashes(
                    combine_hashes(text_indices, self.earlier), self.previous
                ),
                self.hashes,
            )
        )
        is_repeated = np.ones(len(trigrams), bool)
        is_repeated[order[find_run_offsets(trigrams)[:-1]]] = False
        return is_repeated


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labeller's per-class accuracy (Dawid and Skene, 1979)."""

    good_share: float
    accuracy_on_bad: np.ndarray
    accuracy_on_good: np.ndarray

    @staticmethod
    def fit(
        votes: np.ndarray,
        counts: np.ndarray,
        n_steps: int = 100,
        prior_weight: float = 10,
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on rows of `votes` weighted by `counts`.

        EM starts from a prior, worth `prior_weight` texts, that labellers rarely reject good texts but miss some bad
        ones. Each labeller is constrained to be no worse than chance, which prevents label switching.
        """
        n_labellers = votes.shape[1]
        model = prior = LabelModel(
            0.8, np.full(n_labellers, 0.6), np.full(n_labellers, 0.95)
        )

        def estimate_accuracy(
            weights: np.ndarray, label: int, prior_accuracy: np.ndarray
        ) -> np.ndarray:
            return (weights @ (votes == label) + prior_weight * prior_accuracy) / (
                weights @ (votes != ABSTAIN) + prior_weight
            )

        for _ in range(n_steps):
            good_counts = counts * model.posterior(votes)
            accuracy_on_good = np.maximum(
                estimate_accuracy(good_counts, GOOD, prior.accuracy_on_good), 0.5
            )
            accuracy_on_bad = np.maximum(
                estimate_accuracy(counts - good_counts, BAD, prior.accuracy_on_bad),
                1 - accuracy_on_good,
            )
            good_share = (good_counts.sum() + prior_weight * prior.good_share) / (
                counts.sum() + prior_weight
            )
            model = LabelModel(good_share, accuracy_on_bad, accuracy_on_good)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of `votes`."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD)
            @ np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
            + (votes == BAD)
            @ np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        )
        return sigmoid(log_odds)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
