"""Compact windows: all long subsequences of a text, grouped by their min-hash.

In the Cartesian tree of a hash sequence, each node is the minimum of a span, and its children are
the minima of the subspans to its left and right. Every subsequence of the span that contains the
node shares its min-hash. Pruning spans shorter than the minimum length ``t`` leaves about
``2n / t`` nodes to represent the ``n ** 2 / 2`` subsequences (Peng, Wang and Deng,
"Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation", 2023).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import (
    offsets_to_segment_ids,
    concat_ranges,
    rehash,
    run_start_mask,
)
from orderloom.llm.words import HASHES_PER_STEP, HashSequences

# 2**32 divided by the golden ratio. Scrambling positions keeps the tree shallow when hashes tie.
_HASH_MULTIPLIER = 0x9E3779B9
_INVERSE_HASH_MULTIPLIER = pow(_HASH_MULTIPLIER, -1, 2**32)
_PRIORITY_MASK = 2**64 - 2**32


class Windows(NamedTuple):
    """Tree nodes, each with a min-hash, sequence id and span ``[start, end)`` around its minimum."""

    signature: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    centre: np.ndarray
    end: np.ndarray

    def where(self, selector: np.ndarray) -> "Windows":
        """Select windows by boolean mask or index array."""
        return Windows(*(column[selector] for column in self))

    def starts_of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's half-open range of start positions for subsequences of ``length``."""
        starts = np.maximum(self.start, self.centre - length + 1)
        return starts, np.minimum(self.centre, self.end - length) + 1

    def runs_of(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first window index and merged ``starts_of`` range per run of equal min-hashes.

        A run spans multiple windows when hashes tie, as in periodic text.
        """
        order = np.lexsort((self.centre, self.signature))
        ordered = self.where(order)
        starts, ends = ordered.starts_of(length)
        is_run_start = run_start_mask(ordered.signature, ordered.owner) | (
            starts != np.roll(ends, 1)
        )
        return (
            order[is_run_start],
            starts[is_run_start],
            ends[np.roll(is_run_start, -1)],
        )


def compact_windows(tokens: HashSequences, min_length: int, n_hashes: int) -> Windows:
    """Compute the windows of at least ``min_length`` tokens for each hash function.

    A node spans that many tokens if and only if it is the minimum of ``min_length`` consecutive
    tokens. Its span is bounded by its ancestors, the nearest smaller nodes, so the rest of the tree
    is never built.
    """
    windows = []
    for seed, (keys, seq_ids, centre) in enumerate(
        _iter_window_nodes(tokens, min_length, n_hashes)
    ):
        left = _previous_smaller_indices(keys, seq_ids)
        right = _previous_smaller_indices(keys[::-1], seq_ids[::-1])[::-1]
        start = np.where(left < 0, tokens.offsets[seq_ids], centre[left] + 1)
        end = np.where(right < 0, tokens.offsets[seq_ids + 1], centre[::-1][right])
        windows.append(
            (rehash(tokens.values[centre], seed), seq_ids, start, centre, end)
        )
    return Windows(*map(np.concatenate, zip(*windows)))


def window_centres(tokens: HashSequences, min_length: int, n_hashes: int) -> np.ndarray:
    """Return the distinct centres of the ``compact_windows`` in ascending order."""
    is_centre = np.zeros(len(tokens.values), bool)
    for _, _, centre in _iter_window_nodes(tokens, min_length, n_hashes):
        is_centre[centre] = True
    return np.flatnonzero(is_centre)


def _iter_window_nodes(
    tokens: HashSequences, min_length: int, n_hashes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the window keys, sequence ids and centres for each hash function, in text order."""
    seq_ids = offsets_to_segment_ids(tokens.offsets)
    positions = concat_ranges(0, tokens.lengths).astype(np.uint32)
    tiebreakers = (positions * np.uint32(_HASH_MULTIPLIER)).astype(np.uint64)
    is_seq_start = positions == 0
    in_bounds = positions <= np.repeat(tokens.lengths - min_length, tokens.lengths)
    for multiplier in rehash(np.arange(n_hashes, dtype=np.uint64), 0) | 1:
        nodes = [(tiebreakers[:0], seq_ids[:0])]
        for offset in range(0, len(seq_ids) - min_length + 1, HASHES_PER_STEP):
            batch = slice(offset, offset + HASHES_PER_STEP + min_length - 1)
            keys = tokens.values[batch] * multiplier
            keys &= _PRIORITY_MASK
            keys |= tiebreakers[batch]
            minima = _sliding_minima(keys, min_length)
            batch = slice(offset, offset + len(minima))
            run_starts = np.flatnonzero(
                (run_start_mask(minima) | is_seq_start[batch]) & in_bounds[batch]
            )
            nodes.append((minima[run_starts], seq_ids[batch][run_starts]))
        keys, node_seq_ids = map(np.concatenate, zip(*nodes))
        centre = tokens.offsets[node_seq_ids] + keys.astype(np.uint32) * np.uint32(
            _INVERSE_HASH_MULTIPLIER
        )
        is_new = run_start_mask(centre)
        yield keys[is_new], node_seq_ids[is_new], centre[is_new]


def _sliding_minima(keys: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while step := min(width, window_size - width):
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys


def _previous_smaller_indices(keys: np.ndarray, seq_ids: np.ndarray) -> np.ndarray:
    """Return the index of each key's nearest smaller predecessor in the same sequence, or -1."""
    previous = np.where(run_start_mask(seq_ids), -1, np.arange(len(keys)) - 1)
    keys = np.append(keys, np.uint64(0))
    pending = np.flatnonzero(keys[previous] > keys[:-1])
    while len(pending):
        previous[pending] = candidates = previous[previous[pending]]
        pending = pending[keys[candidates] > keys[pending]]
    return previous
