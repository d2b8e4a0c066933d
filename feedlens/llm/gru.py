"""A bidirectional GRU for sequence labeling, which predicts a label at every token position.

Gates and candidate states use softsign, x / (1 + |x|), which is shaped like tanh but avoids the
exponential. Computation is vectorized over both directions and over a batch of sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

ADAM_BETAS = (0.9, 0.99)
MAX_GRADIENT_NORM = 1.0


class StepActivations(NamedTuple):
    """Activations of one time step, each with shape (direction, batch, hidden)."""

    update: np.ndarray
    reset: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


class GruNetwork(NamedTuple):
    """GRU weights.

    The leading axes of `inputs` and `recurrent` are gate (update, reset, candidate) and direction.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        vocab_size: int,
        hidden_size: int,
        num_labels: int,
        rng: np.random.Generator,
    ) -> GruNetwork:
        """Initialize random weights, biasing the update gates to give units different timescales."""
        inputs = rng.normal(0, 0.5, (3, 2, vocab_size, hidden_size))
        inputs[0] += np.linspace(1, -4, hidden_size)
        recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
        return cls(
            *(
                w.astype(np.float32)
                for w in (inputs, recurrent, outputs, np.zeros(num_labels))
            )
        )

    def label(self, tokens: np.ndarray, margin: int = 0) -> np.ndarray:
        """Return (position, label, batch) probabilities for tokens of shape (position, batch).

        The first and last `margin` tokens only provide context and are excluded from the output.
        """
        input_indices = self._input_rows(tokens)[: len(tokens) - margin]
        shape = len(input_indices) - margin, 2, len(self.bias), tokens.shape[1]
        directional_logits = np.empty(shape, self.bias.dtype)
        for logits, step in zip(
            directional_logits, islice(self._steps(input_indices), margin, None)
        ):
            np.matmul(self.outputs, step.state.swapaxes(1, 2), out=logits)
        return self._probabilities(directional_logits)

    def gradient(
        self, tokens: np.ndarray, targets: np.ndarray
    ) -> tuple[float, GruNetwork]:
        """Return the cross-entropy loss and its gradient.

        `targets` holds weighted labels in the same shape as the output of `label`.
        """
        input_indices = self._input_rows(tokens)
        activations = [
            StepActivations(*map(np.copy, step)) for step in self._steps(input_indices)
        ]
        states = np.stack([step.state for step in activations])
        probabilities = self._probabilities(self.outputs @ states.swapaxes(2, 3))
        loss = -(targets * np.log(probabilities + 1e-30)).sum()

        d_logits = probabilities * targets.sum(axis=1, keepdims=True) - targets
        d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_directional_logits.swapaxes(2, 3) @ self.outputs
        d_inputs, d_recurrent = self._through_time(input_indices, activations, d_states)
        d_outputs = (d_directional_logits @ states).sum(axis=0)
        return float(loss), GruNetwork(
            d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))
        )

    def _input_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Return row indices into a gate's input weights for each time step and direction."""
        return np.stack([tokens, tokens[::-1]], axis=1) + [[0], [self.inputs.shape[2]]]

    def _steps(self, input_indices: np.ndarray) -> Iterator[StepActivations]:
        """Yield each time step's activations, overwriting the same buffers to stay in CPU cache."""
        embeddings = self.inputs.reshape(3, -1, self.inputs.shape[3])
        activations, hidden_proj = np.empty(
            (2, 3, *input_indices.shape[1:], embeddings.shape[2]), embeddings.dtype
        )
        gates = activations[:2]
        scratch = hidden_proj[:2]
        state = np.zeros_like(activations[0])
        step = StepActivations(*activations, hidden_proj[2], state)
        update, reset, candidate = activations
        for step_indices in input_indices:
            embeddings.take(step_indices, axis=1, out=activations, mode="clip")
            np.matmul(state, self.recurrent, out=hidden_proj)
            gates += hidden_proj[:2]
            _softsign(gates, scratch)
            gates += 1
            gates *= 0.5
            candidate += np.multiply(reset, step.recalled, out=scratch[0])
            _softsign(candidate, scratch[0])
            delta = np.subtract(candidate, state, out=scratch[0])
            delta *= update
            state += delta
            yield step

    def _probabilities(self, directional_logits: np.ndarray) -> np.ndarray:
        logits = directional_logits[:, 0] + directional_logits[::-1, 1]
        logits += self.bias[:, None]
        logits -= logits.max(axis=1, keepdims=True)
        probabilities = np.exp(logits, out=logits)
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        return probabilities

    def _through_time(
        self,
        input_indices: np.ndarray,
        activations: list[StepActivations],
        d_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the input and recurrent weight gradients."""
        d_embedded = np.empty((3, *d_states.shape), d_states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for t, (update, reset, candidate, hidden_proj, state) in reversed(
            list(enumerate(activations))
        ):
            prev_state = activations[t - 1].state if t else np.zeros_like(state)
            d_state = d_state + d_states[t]
            d_candidate = d_state * update * (1 - np.abs(candidate)) ** 2
            d_embedded[0, t] = (
                d_state * (candidate - prev_state) * _gate_derivative(update)
            )
            d_embedded[1, t] = d_candidate * hidden_proj * _gate_derivative(reset)
            d_embedded[2, t] = d_candidate
            d_hidden_proj = d_embedded[:, t].copy()
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(0)

        d_by_unit = d_embedded.reshape(3, input_indices.size, -1).swapaxes(1, 2)
        num_embeddings = 2 * self.inputs.shape[2]
        sums = [
            [
                np.bincount(input_indices.ravel(), d_unit, num_embeddings)
                for d_unit in d_gate
            ]
            for d_gate in d_by_unit
        ]
        return (
            np.array(sums, d_embedded.dtype).swapaxes(1, 2).reshape(self.inputs.shape),
            d_recurrent,
        )


def train(
    network: GruNetwork,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> GruNetwork:
    """Train a copy of the network using Adam with gradient clipping.

    Each step consumes one learning rate and one (tokens, targets) batch.
    """
    network = GruNetwork(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in ADAM_BETAS
    )
    for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
        _, gradients = network.gradient(*batch)
        norm = np.sqrt(sum((grad**2).sum() for grad in gradients))
        m_rate, v_rate = ((1 - beta) / (1 - beta**step) for beta in ADAM_BETAS)
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            grad /= max(1, norm / MAX_GRADIENT_NORM)
            m += m_rate * (grad - m)
            v += v_rate * (grad**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network


def _softsign(values: np.ndarray, scratch: np.ndarray) -> None:
    """Apply softsign in place; allocating at every step would evict other arrays from CPU cache."""
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2
