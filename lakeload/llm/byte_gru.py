"""A bidirectional GRU (Cho et al., 2014) that labels every position in a byte sequence.

Token matrices have shape (time, batch), and batch is the last axis of every activation. Each time step can then
process a thousand sequences with a few vectorised operations on contiguous arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from lakeload.llm.learning import Weights, random_weights

# Token ID used to right-pad sequences. Padded positions have no label.
PADDING = 256

_EMBEDDING_WIDTH = 8
_DIRECTIONS = (slice(None), slice(None, None, -1))


class _Step(NamedTuple):
    embedded: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_gru_weights(
    rng: np.random.Generator, hidden_size: int, num_labels: int
) -> Weights:
    """Initialise weights for ``hidden_size`` units per direction. Gate biases are learned through one embedding
    dimension, which is initialised to 1 for all tokens."""
    weights = random_weights(
        rng,
        embedding=(PADDING + 1, _EMBEDDING_WIDTH),
        input=(2, 3 * hidden_size, _EMBEDDING_WIDTH),
        recurrent=(2, 3 * hidden_size, hidden_size),
        output=(2, num_labels, hidden_size),
    )
    weights["embedding"][:, 0] = 1
    return weights | {"bias": np.zeros((num_labels, 1), np.float32)}


def _run_gru_steps(
    weights: Weights, direction: int, tokens: np.ndarray
) -> Iterator[_Step]:
    """Yield each time step's activations for one direction. ``gates`` stacks the reset gate, then the update gate."""
    hidden_size = weights["recurrent"].shape[-1]
    state = np.zeros((hidden_size, tokens.shape[1]), weights["recurrent"].dtype)
    for step_tokens in tokens[_DIRECTIONS[direction]]:
        embedded = weights["embedding"].take(step_tokens, axis=0)
        prev_state = state
        input_proj = weights["input"][direction] @ embedded.T
        hidden_proj = weights["recurrent"][direction] @ prev_state
        gates = input_proj[: 2 * hidden_size]
        candidate = input_proj[2 * hidden_size :]
        recurrent_term = hidden_proj[2 * hidden_size :]
        gates += hidden_proj[: 2 * hidden_size]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[:hidden_size] * recurrent_term
        np.tanh(candidate, out=candidate)
        state = candidate - prev_state
        state *= gates[hidden_size:]
        state += prev_state
        yield _Step(embedded, prev_state, gates, recurrent_term, candidate, state)


def _compute_probabilities(
    weights: Weights,
    shape: tuple[int, int],
    steps_by_direction: Iterable[Iterable[_Step]],
) -> np.ndarray:
    logits = np.tile(weights["bias"], (shape[0], 1, shape[1]))
    for direction, steps in enumerate(steps_by_direction):
        for step_logits, step in zip(logits[_DIRECTIONS[direction]], steps):
            step_logits += weights["output"][direction] @ step.state
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs /= probs.sum(axis=1, keepdims=True)
    return probs


def predict_position_probabilities(weights: Weights, tokens: np.ndarray) -> np.ndarray:
    """Return label probabilities for every position, with shape (time, label, batch)."""
    return _compute_probabilities(
        weights,
        tokens.shape,
        (_run_gru_steps(weights, direction, tokens) for direction in (0, 1)),
    )


def gradients(weights: Weights, tokens: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute gradients of the mean per-byte cross-entropy against sequence labels by backpropagation through time."""
    steps_by_direction = [
        list(_run_gru_steps(weights, direction, tokens)) for direction in (0, 1)
    ]
    d_logits = _compute_probabilities(weights, tokens.shape, steps_by_direction)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= (tokens != PADDING)[:, None] / np.count_nonzero(tokens != PADDING)
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["bias"][:, 0] = d_logits.sum(axis=(0, 2))
    d_embedded = np.zeros((*tokens.shape, _EMBEDDING_WIDTH), d_logits.dtype)
    for direction, steps in enumerate(steps_by_direction):
        d_state = np.zeros_like(steps[0].state)
        for position, step in zip(
            reversed(range(len(steps))[_DIRECTIONS[direction]]), reversed(steps)
        ):
            reset_gate = step.gates[: len(d_state)]
            update_gate = step.gates[len(d_state) :]
            d_state += weights["output"][direction].T @ d_logits[position]
            d_candidate = d_state * update_gate * (1 - step.candidate**2)
            d_gates = np.concatenate(
                [
                    d_candidate * step.recalled,
                    d_state * (step.candidate - step.previous),
                ]
            )
            d_gates *= 2 * step.gates * (1 - step.gates)
            d_input_proj = np.concatenate([d_gates, d_candidate])
            d_hidden_proj = np.concatenate([d_gates, d_candidate * reset_gate])
            grads["output"][direction] += d_logits[position] @ step.state.T
            grads["input"][direction] += d_input_proj @ step.embedded
            grads["recurrent"][direction] += d_hidden_proj @ step.previous.T
            d_embedded[position] += d_input_proj.T @ weights["input"][direction]
            d_state = (
                d_state * (1 - update_gate)
                + weights["recurrent"][direction].T @ d_hidden_proj
            )
    np.add.at(grads["embedding"], tokens, d_embedded)
    return grads
