"""A bidirectional gated recurrent unit (GRU) network for per-byte classification.

The input is a matrix with one window of bytes per column, padded at the end with ``PADDING``.
Weights and hidden states store the forward direction at index 0 and the backward one at index 1.
"""

import numpy as np

from orderloom.llm.descent import Weights, sigmoid, softmax

PADDING = 256
_VOCAB_SIZE = PADDING + 1
_KEEP, _RESET, _NEW = range(3)
# Saturates the update gate (_KEEP) at exactly 1, so padding changes no state and gets no gradient.
_GATE_SATURATION = 1e4


class ByteGRU:
    """A single-layer bidirectional GRU with a softmax over both hidden states at each position."""

    def __init__(self, n_classes: int, hidden_size: int, rng: np.random.Generator):
        shapes = {
            "input": (3, 2 * _VOCAB_SIZE, hidden_size),
            "recurrent": (3, 2, hidden_size, hidden_size),
            "output": (2, n_classes, hidden_size),
        }
        self.weights: Weights = {
            name: rng.normal(0, 0.5 / np.sqrt(hidden_size), shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        self.weights["input"][_KEEP] += 1
        self.weights["input"][_KEEP, PADDING::_VOCAB_SIZE] = _GATE_SATURATION

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each position of each window, with zeros for padding."""
        return self._classify(self._run(_bidirectional_indices(windows))[1:]) * (
            windows != PADDING
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _bidirectional_indices(windows)
        cache = []
        states = self._run(input_ids, cache)
        is_byte = windows != PADDING
        d_logits = self._classify(states[1:])
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= is_byte / is_byte.sum()
        d_logits = np.stack([d_logits, d_logits[:, ::-1]]).transpose(2, 0, 3, 1).copy()
        d_states = d_logits @ self.weights["output"]

        recurrent_transposed = self.weights["recurrent"].swapaxes(2, 3).copy()
        d_input = np.empty((len(input_ids), 3, *states[0].shape), states.dtype)
        d_recurrent = np.zeros_like(recurrent_transposed)
        d_hidden_next = 0
        for step in reversed(range(len(input_ids))):
            (update, reset), hidden_proj, candidate = cache[step]
            d_hidden = d_states[step] + d_hidden_next
            d_gates = d_input[step]
            d_gates[_NEW] = d_hidden * (1 - update) * (1 - candidate**2)
            d_gates[_KEEP] = (
                d_hidden * (states[step] - candidate) * update * (1 - update)
            )
            d_gates[_RESET] = d_gates[_NEW] * hidden_proj * reset * (1 - reset)
            d_gates = d_gates.copy()
            d_gates[_NEW] *= reset
            d_recurrent += states[step].swapaxes(1, 2) @ d_gates
            d_hidden_next = d_hidden * update + (d_gates @ recurrent_transposed).sum(
                axis=0
            )

        d_units = d_input.transpose(1, 4, 0, 2, 3).reshape(-1, input_ids.size)
        d_embeddings = [
            np.bincount(input_ids.ravel(), grad, 2 * _VOCAB_SIZE) for grad in d_units
        ]
        return {
            "input": np.reshape(d_embeddings, (3, -1, 2 * _VOCAB_SIZE)).swapaxes(1, 2),
            "recurrent": d_recurrent,
            "output": (d_logits.swapaxes(2, 3) @ states[1:]).sum(axis=0),
        }

    def _run(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial and per-step hidden states, indexed by step, direction and window."""
        w_input = self.weights["input"]
        w_recurrent = self.weights["recurrent"]
        states = np.empty(
            (len(input_ids) + 1, *input_ids.shape[1:], w_input.shape[2]), w_input.dtype
        )
        states[0] = 0
        for step, step_ids in enumerate(input_ids):
            input_proj = w_input.take(step_ids, axis=1)
            hidden_proj = states[step] @ w_recurrent
            gates = sigmoid(input_proj[:_NEW] + hidden_proj[:_NEW])
            candidate = np.tanh(input_proj[_NEW] + gates[_RESET] * hidden_proj[_NEW])
            np.add(
                candidate,
                gates[_KEEP] * (states[step] - candidate),
                out=states[step + 1],
            )
            if cache is not None:
                cache.append((gates, hidden_proj[_NEW], candidate))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        logits = self.weights["output"] @ states.swapaxes(2, 3)
        return softmax((logits[:, 0] + logits[::-1, 1]).swapaxes(0, 1))


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the input embedding indices for each step, direction and window."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )
