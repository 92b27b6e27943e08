"""NumPy training and inference for a bidirectional GRU that classifies every byte of a window.

Windows are arrays of shape (position, window), padded with `PADDING`, which leaves the hidden state unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from coursemart.llm.optimiser import Adam

PADDING = 256
_UPDATE, _RESET, _NEW = range(3)
# Negative enough to saturate the update gate at 0 for any hidden state.
_CLOSED_GATE_LOGIT = -1e4
_LEARNING_RATE = 0.04


@dataclass(frozen=True)
class GRUDirection:
    """Weights for one direction of the GRU. Gates are sigmoids, computed as (1 + tanh) / 2."""

    inputs: np.ndarray  # (gate, byte, unit)
    recurrent: np.ndarray  # (gate, unit, unit)
    outputs: np.ndarray  # (unit, label)

    @staticmethod
    def initial(
        hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> GRUDirection:
        inputs = rng.normal(0, 0.1, (3, PADDING + 1, hidden_size))
        # Stagger the update gate biases so units start with different memory timescales.
        inputs[_UPDATE] -= np.linspace(0, 1.5, hidden_size)
        inputs[_UPDATE, PADDING] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, 0.5 / hidden_size**0.5, (3, hidden_size, hidden_size))
        outputs = rng.normal(0, 0.3, (hidden_size, n_labels))
        return GRUDirection(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
        )

    def steps(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the gate activations, the candidate's recurrent term and the new hidden state for each position."""
        state = np.zeros((windows.shape[1], len(self.outputs)), self.outputs.dtype)
        for byte_ids in windows:
            gates = self.inputs.take(byte_ids, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates = gates[:_NEW]
            candidate = gates[_NEW]
            sigmoid_gates += hidden_proj[:_NEW]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_NEW]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= gates[_UPDATE]
            next_state += state
            state = next_state
            yield gates, hidden_proj[_NEW], state

    def gradients(
        self, windows: np.ndarray, steps: Sequence[tuple], logit_grads: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate through time from `logit_grads`, of shape (position, window, label)."""
        gates, candidate_proj, states = map(np.stack, zip(*steps, strict=True))
        update, reset, candidate = gates.swapaxes(0, 1)
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        # Derivatives of the hidden state with respect to each gate's pre-activation and its recurrent term.
        d_candidate = update * (1 - candidate * candidate)
        d_update = 2 * update * (1 - update) * (candidate - prev_states)
        d_reset = 2 * reset * (1 - reset) * candidate_proj * d_candidate
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        state_grads = logit_grads @ self.outputs.T
        recurrent_transposed = self.recurrent.swapaxes(1, 2).copy()
        carry = 1 - update
        for t in range(len(windows) - 1, 0, -1):
            state_grads[t - 1] += state_grads[t] * carry[t] + (
                (state_grads[t] * d_hidden_proj[t]) @ recurrent_transposed
            ).sum(axis=0)

        hidden_size = len(self.outputs)
        flat_indices = (
            windows[..., None].astype(np.intp) * hidden_size + np.arange(hidden_size)
        ).ravel()
        input_grads = [
            np.bincount(
                flat_indices, (state_grads * d_gate).ravel(), self.inputs[0].size
            )
            for d_gate in (d_update, d_reset, d_candidate)
        ]
        recurrent_grads = prev_states.reshape(-1, hidden_size).T @ (
            state_grads * d_hidden_proj.swapaxes(0, 1)
        ).reshape(3, -1, hidden_size)
        output_grads = states.reshape(-1, hidden_size).T @ logit_grads.reshape(
            -1, logit_grads.shape[-1]
        )
        return [
            np.reshape(input_grads, self.inputs.shape),
            recurrent_grads,
            output_grads,
        ]


@dataclass(frozen=True)
class BidirectionalGRU:
    forward: GRUDirection
    backward: GRUDirection

    @staticmethod
    def initial(
        hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        return BidirectionalGRU(
            GRUDirection.initial(hidden_size, n_labels, rng),
            GRUDirection.initial(hidden_size, n_labels, rng),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            param
            for direction in (self.forward, self.backward)
            for param in (direction.inputs, direction.recurrent, direction.outputs)
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, label, window), with 0 at padded positions."""
        return self._softmax(
            windows, self.forward.steps(windows), self.backward.steps(windows[::-1])
        )

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean cross-entropy and its gradients for `weights`. Each position takes its window's label."""
        forward_steps = list(self.forward.steps(windows))
        backward_steps = list(self.backward.steps(windows[::-1]))
        logit_grads = (
            self._softmax(windows, forward_steps, backward_steps).swapaxes(1, 2).copy()
        )
        valid_mask = windows != PADDING
        batch_indices = np.arange(len(labels))
        loss = -np.log(logit_grads[:, batch_indices, labels][valid_mask] + 1e-30).mean()
        logit_grads[:, batch_indices, labels] -= valid_mask
        logit_grads /= valid_mask.sum()
        gradients = self.forward.gradients(windows, forward_steps, logit_grads)
        return float(loss), gradients + self.backward.gradients(
            windows[::-1], backward_steps, logit_grads[::-1]
        )

    def train(
        self, batches: Iterator[tuple[np.ndarray, np.ndarray]], n_steps: int
    ) -> None:
        """Train on `n_steps` batches of (windows, labels)."""
        optimiser = Adam(self.weights, _LEARNING_RATE, n_steps)
        for _ in range(n_steps):
            _, gradients = self.loss_and_gradients(*next(batches))
            norm = np.sqrt(sum(np.vdot(gradient, gradient) for gradient in gradients))
            optimiser.step([gradient / max(norm, 1) for gradient in gradients])

    def _softmax(
        self,
        windows: np.ndarray,
        forward_steps: Iterable[tuple],
        backward_steps: Iterable[tuple],
    ) -> np.ndarray:
        logits = np.zeros(
            (len(windows), self.forward.outputs.shape[1], windows.shape[1]),
            self.forward.outputs.dtype,
        )
        for direction, steps, logits_view in (
            (self.forward, forward_steps, logits),
            (self.backward, backward_steps, logits[::-1]),
        ):
            for (_, _, state), step_logits in zip(steps, logits_view, strict=True):
                step_logits += direction.outputs.T @ state.T
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= (windows != PADDING)[:, None] / logits.sum(axis=1, keepdims=True)
        return logits
