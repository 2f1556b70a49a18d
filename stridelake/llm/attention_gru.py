"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

The GRU follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Array axes are ordered
(step, gate, direction, window, unit), omitting any that don't apply, so that both directions
are computed in the same operations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]
_RESET, _UPDATE, _CANDIDATE = range(3)


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def init_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights, with signs chosen so that larger inputs increase both attention and the logit.

    Training uses only the top-scoring window of each text. With the opposite sign, informative windows would
    never be selected.
    """
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (3, 2, n_inputs, n_units)),
        "recurrent": rng.normal(0, 0.5 * n_units**-0.5, (3, 2, n_units, n_units)),
        "gate_bias": np.zeros((3, 2, 1, n_units)),
        "attention": np.abs(rng.normal(0, n_units**-0.5, (2, n_units, 1))),
        "output": np.abs(rng.normal(0, n_units**-0.5, (2, n_units, 1))),
        "output_bias": np.full(1, -2.0),
    }
    weights["input"][_CANDIDATE] = np.abs(weights["input"][_CANDIDATE])
    return {name: values.astype(np.float32) for name, values in weights.items()}


def project(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """Compute the input projections for each gate, with the reverse direction's rows after the forward ones."""
    return (vectors @ weights["input"] + weights["gate_bias"]).reshape(
        3, 2 * len(vectors), -1
    )


@dataclass
class ForwardCache:
    """Activations saved during the forward pass for backpropagation."""

    steps: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    attention: np.ndarray | None = None
    votes: np.ndarray | None = None


def forward(
    weights: Weights,
    projected: np.ndarray,
    input_ids: np.ndarray,
    mask: np.ndarray,
    cache: ForwardCache | None = None,
) -> np.ndarray:
    """Compute one logit per window. `input_ids[step, window]` indexes `projected`; `mask` is false for padding."""
    n_steps, n_windows = input_ids.shape
    row_ids = np.stack([input_ids, input_ids[::-1] + projected.shape[1] // 2], axis=1)
    # Pooling is linear, so each hidden state can be reduced immediately to an attention score and a per-step logit.
    readout_weights = np.concatenate([weights["attention"], weights["output"]], axis=2)
    readouts = np.empty((n_steps, 2, n_windows, 2), projected.dtype)
    state = np.zeros((2, n_windows, projected.shape[2]), projected.dtype)
    for step in range(n_steps):
        input_proj = projected.take(row_ids[step], axis=1)
        hidden_proj = state @ weights["recurrent"]
        gates = sigmoid(input_proj[:_CANDIDATE] + hidden_proj[:_CANDIDATE])
        candidate = np.tanh(
            input_proj[_CANDIDATE] + gates[_RESET] * hidden_proj[_CANDIDATE]
        )
        prev_state = state
        state = candidate + gates[_UPDATE] * (state - candidate)
        np.matmul(state, readout_weights, out=readouts[step])
        if cache is not None:
            cache.steps.append(
                (prev_state, gates, hidden_proj[_CANDIDATE], candidate, state)
            )
    scores, step_logits = np.moveaxis(readouts[:, 0] + readouts[::-1, 1], 2, 0)
    scores = np.where(mask, scores, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    if cache is not None:
        cache.attention, cache.votes = attention, step_logits
    return (attention * step_logits).sum(axis=0) + weights["output_bias"]


def backward(
    weights: Weights, vectors: np.ndarray, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` and return the gradients of the weights and of `vectors[step, window]`."""
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (
        cache.votes - (cache.attention * cache.votes).sum(axis=0)
    )
    d_readouts = np.stack([d_scores, d_step_logits], axis=2)
    d_readouts = np.stack([d_readouts, d_readouts[::-1]], axis=1)
    d_states = (
        d_readouts
        @ np.concatenate([weights["attention"], weights["output"]], axis=2).mT
    )
    prev_states, gates, hidden_proj, candidate, states = map(
        np.stack, zip(*cache.steps)
    )
    d_input_proj = np.empty((len(states), 3, *states.shape[1:]), states.dtype)
    d_hidden_proj = np.empty_like(d_input_proj)
    d_prev_state = 0
    for step in reversed(range(len(states))):
        reset, update = gates[step]
        d_state = d_states[step] + d_prev_state
        d_candidate = d_state * (1 - update) * (1 - candidate[step] ** 2)
        d_input_proj[step, _RESET] = (
            d_candidate * hidden_proj[step] * reset * (1 - reset)
        )
        d_input_proj[step, _UPDATE] = (
            d_state * (prev_states[step] - candidate[step]) * update * (1 - update)
        )
        d_input_proj[step, _CANDIDATE] = d_candidate
        d_hidden_proj[step] = d_input_proj[step]
        d_hidden_proj[step, _CANDIDATE] *= reset
        d_prev_state = d_state * update + (
            d_hidden_proj[step] @ weights["recurrent"].mT
        ).sum(axis=0)
    d_readout_weights = (states.mT @ d_readouts).sum(axis=0)
    bidirectional_inputs = np.stack([vectors, vectors[::-1]], axis=1)
    gradients = {
        "input": (bidirectional_inputs[:, None].mT @ d_input_proj).sum(axis=0),
        "recurrent": (prev_states[:, None].mT @ d_hidden_proj).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
        "attention": d_readout_weights[..., :1],
        "output": d_readout_weights[..., 1:],
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_vectors = (d_input_proj @ weights["input"].mT).sum(axis=1)
    return gradients, d_vectors[:, 0] + d_vectors[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
