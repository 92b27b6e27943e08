"""Gradient descent for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates `weights` in place.

    The learning rate decays linearly to zero over the second half of training.
    """

    def __init__(
        self, weights: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ):
        self._weights = weights
        self._learning_rate = learning_rate
        self._n_steps = n_steps
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._learning_rate * min(1, 2 * (1 - self._taken / self._n_steps))
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for param, (first_moment, second_moment), gradient in zip(
            self._weights, self._moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
