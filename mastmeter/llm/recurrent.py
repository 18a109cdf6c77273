"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have the axes (step, feature, window). Both directions are computed together along an extra axis of size two.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

# Maps the gradient of the loss with respect to the logits to its gradients with respect to the weights and inputs.
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. Rows of `input`, `recurrent` and `bias` are ordered: reset, update, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, training: bool = False
) -> tuple[np.ndarray, BackwardFn | None]:
    """Return the logit for each window and, if `training` is set, the backward function."""
    num_steps, _, num_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), inputs.dtype)
    activations = []
    for step in range(num_steps):
        x_proj = weights["input"] @ bidir_inputs[step] + weights["bias"]
        h_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate_h_proj = h_proj[:, 2 * hidden_size :]
        candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * candidate_h_proj)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        if training:
            activations.append((reset, update, candidate_h_proj, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = weights["attention"] @ outputs
    step_logits = weights["output"] @ outputs
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - pooled)
        d_outputs = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )
        d_x_proj, d_h_proj = _backprop_through_time(
            weights["recurrent"], states, activations, d_states
        )
        d_inputs = weights["input"].mT @ d_x_proj
        gradients = {
            "input": (d_x_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (d_h_proj @ states[:-1].mT).sum(axis=0),
            "bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sfw,sw->f", outputs, d_scores),
            "output": np.einsum("sfw,sw->f", outputs, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward if training else None


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    states: np.ndarray,
    activations: list[tuple[np.ndarray, ...]],
    d_states: np.ndarray,
) -> np.ndarray:
    """Return the gradients with respect to the input and hidden-state projections at each step."""
    num_steps, _, hidden_size, num_windows = d_states.shape
    d_x_proj, d_h_proj = gradients = np.empty(
        (2, num_steps, 2, 3 * hidden_size, num_windows), states.dtype
    )
    d_carry = 0
    for step in reversed(range(num_steps)):
        reset, update, candidate_h_proj, candidate = activations[step]
        d_state = d_states[step] + d_carry
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
        d_update = d_state * (states[step] - candidate) * update * (1 - update)
        np.concatenate([d_reset, d_update, d_candidate], axis=1, out=d_x_proj[step])
        np.concatenate(
            [d_reset, d_update, d_candidate * reset], axis=1, out=d_h_proj[step]
        )
        d_carry = d_state * update + recurrent_weights.mT @ d_h_proj[step]
    return gradients


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                bias_corrected_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-6)
            )
