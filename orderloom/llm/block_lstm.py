"""A bidirectional LSTM that classifies each block of a page as main content or boilerplate.

The design follows Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence
Labeling Model" (2020). Pages are batched as packed sequences, without padding: timestep ``t``
holds block ``t`` of every page that has one, longest page first. The reverse direction, at
index 1 of the weights and states, reads the blocks from the end.
"""

import numpy as np

from orderloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from orderloom.llm.block_features import (
    N_NUMERIC_FEATURES,
    PATH_BUCKETS,
    WORD_BUCKETS,
    Blocks,
)
from orderloom.llm.descent import Weights, sigmoid

_WRITE, _FORGET, _SHOW, _NEW = range(4)


class BlockLSTM:
    """A block embedding, one LSTM layer in each direction, and a logistic output."""

    def __init__(self, hidden_size: int, rng: np.random.Generator):
        shapes = {
            "dense": (WORD_BUCKETS + N_NUMERIC_FEATURES, hidden_size),
            "input": (4, 2, hidden_size, hidden_size),
            "recurrent": (4, 2, hidden_size, hidden_size),
            "output": (2, hidden_size, 1),
        }
        self.weights: Weights = {
            name: rng.normal(0, 0.7 / np.sqrt(hidden_size), shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        # Initialize to zero so that words and markers unseen in training have no effect.
        self.weights["dense"][:WORD_BUCKETS] = 0
        self.weights["paths"] = np.zeros((PATH_BUCKETS, hidden_size), np.float32)
        self.weights["bias"] = np.zeros((4, 2, 1, hidden_size), np.float32)
        self.weights["bias"][_FORGET] = 1

    def probabilities(self, blocks: Blocks) -> np.ndarray:
        """Predict the probability that each block is main content, given all blocks of its page."""
        return _ForwardPass(self.weights, blocks).chances

    def gradients(self, blocks: Blocks, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy over blocks by backpropagation through time."""
        forward = _ForwardPass(self.weights, blocks)
        return forward.backward((forward.chances - labels) / len(labels))


class _ForwardPass:
    """A forward pass over one batch, caching the activations needed for backpropagation."""

    def __init__(self, weights: Weights, blocks: Blocks):
        self._weights, self._blocks = weights, blocks
        self._order, self._steps = _build_timestep_schedule(blocks.page_offsets)
        path_embeddings = segment_sums(
            weights["paths"][blocks.paths], blocks.path_offsets
        )
        self._embedded = np.tanh(path_embeddings + blocks.dense @ weights["dense"])
        self._gates = self._embedded[self._order] @ weights["input"] + weights["bias"]
        self._squashed, self._old_cells, self._old_states = np.zeros_like(
            self._gates[:3]
        )
        cell = hidden = np.zeros_like(self._squashed)
        for step in self._steps:
            n_pages = step.stop - step.start
            gates = self._gates[:, :, step]
            cell = self._old_cells[:, step] = cell[:, :n_pages]
            hidden = self._old_states[:, step] = hidden[:, :n_pages]
            gates += hidden @ weights["recurrent"]
            gates[:_NEW], gates[_NEW] = sigmoid(gates[:_NEW]), np.tanh(gates[_NEW])
            cell = gates[_FORGET] * cell + gates[_WRITE] * gates[_NEW]
            hidden = gates[_SHOW] * np.tanh(cell, out=self._squashed[:, step])
        self._states = self._gates[_SHOW] * self._squashed
        self.chances = sigmoid(self._by_block(self._states @ weights["output"]))[:, 0]

    def backward(self, grad_logits: np.ndarray) -> Weights:
        """Compute the weight gradients from the gradient of each block's logit."""
        weights = self._weights
        blocks = self._blocks
        grad_logits = grad_logits[self._order][:, :, None]
        input_gate, forget_gate, output_gate, candidate = self._gates
        grad_gates = self._gates * (1 - self._gates)
        grad_gates[:_NEW] *= [candidate, self._old_cells, self._squashed]
        grad_gates[_NEW] = input_gate * (1 - candidate**2)
        dhidden_dcell = output_gate * (1 - self._squashed**2)
        grad_states = grad_logits * weights["output"].swapaxes(1, 2)
        recurrent_transposed = weights["recurrent"].swapaxes(2, 3).copy()
        grad_cell_next, grad_hidden_next = np.zeros(
            (2, *grad_states.shape), grad_states.dtype
        )
        for step in reversed(self._steps):
            active_pages = slice(step.stop - step.start)
            grad_step_gates = grad_gates[:, :, step]
            grad_hidden = grad_states[:, step] + grad_hidden_next[:, active_pages]
            grad_cell = (
                grad_hidden * dhidden_dcell[:, step] + grad_cell_next[:, active_pages]
            )
            grad_step_gates *= [grad_cell, grad_cell, grad_hidden, grad_cell]
            grad_cell_next[:, active_pages] = grad_cell * forget_gate[:, step]
            grad_hidden_next[:, active_pages] = (
                grad_step_gates @ recurrent_transposed
            ).sum(axis=0)

        grad_embedded = self._by_block(
            (grad_gates @ weights["input"].swapaxes(2, 3)).sum(axis=0)
        )
        grad_embedded *= 1 - self._embedded**2
        grad_units = grad_embedded[offsets_to_segment_ids(blocks.path_offsets)].T
        grad_paths = [
            np.bincount(blocks.paths, grad_unit, PATH_BUCKETS)
            for grad_unit in grad_units
        ]
        return {
            "paths": np.stack(grad_paths, axis=1, dtype=grad_units.dtype),
            "dense": blocks.dense.T @ grad_embedded,
            "input": self._embedded[self._order].swapaxes(1, 2) @ grad_gates,
            "recurrent": self._old_states.swapaxes(1, 2) @ grad_gates,
            "bias": grad_gates.sum(axis=2, keepdims=True),
            "output": self._states.swapaxes(1, 2) @ grad_logits,
        }

    def _by_block(self, packed_values: np.ndarray) -> np.ndarray:
        """Restore block order and sum the values from both directions."""
        total = np.zeros_like(packed_values[0])
        for order, values in zip(self._order, packed_values):
            total[order] += values
        return total


def _build_timestep_schedule(
    page_offsets: np.ndarray,
) -> tuple[np.ndarray, list[slice]]:
    """Return the packed block order for each direction, and each timestep's slice of that order."""
    lengths = np.diff(page_offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(n_active)
    page_indices = longest_first[concat_ranges(0, n_active)]
    timesteps = offsets_to_segment_ids(step_offsets)
    order = np.stack(
        [
            page_offsets[page_indices] + timesteps,
            page_offsets[page_indices + 1] - 1 - timesteps,
        ]
    )
    return order, list(
        map(slice, step_offsets[:-1].tolist(), step_offsets[1:].tolist())
    )
