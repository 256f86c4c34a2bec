"""Batched byte-pair encoding (BPE) merges, prioritized with segment trees.

Each byte sequence has a complete binary tree over its positions. A leaf packs its position with
the rank of the token pair starting there, and each internal node holds the minimum of its
children. The root therefore identifies the leftmost pair with the lowest rank. A merge updates
three leaves and propagates each to the root, so ``n`` bytes take ``O(n log n)`` steps.
"""

from collections.abc import Callable

import numpy as np

NO_PAIR = 2**30
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_NO_KEY = NO_PAIR << _POSITION_BITS


def merge_rows(
    tokens: np.ndarray, get_pair_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply BPE merges to token IDs until none remain, vectorized across rows.

    The width must be a power of two. Rows are right-padded with -1, and the last column must
    contain only padding. In the result, -1 also marks tokens merged into their left neighbour.
    """
    n_rows, width = tokens.shape
    token_ids = tokens.astype(np.int64).ravel()
    next_pos = np.arange(1, len(token_ids) + 1)
    prev_pos = np.arange(-1, len(token_ids) - 1)

    def compute_pair_keys(left: np.ndarray) -> np.ndarray:
        ranks = get_pair_ranks(
            token_ids[left], token_ids.take(next_pos[left], mode="clip")
        )
        return ranks << _POSITION_BITS | left & (width - 1)

    tree = np.empty((n_rows, 2 * width), np.int64)
    tree[:, width:] = compute_pair_keys(np.arange(len(token_ids))).reshape(
        n_rows, width
    )
    for level_start in (width >> height for height in range(1, width.bit_length())):
        children = tree[:, 2 * level_start : 4 * level_start]
        tree[:, level_start : 2 * level_start] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    nodes, active_rows = tree.ravel(), np.arange(n_rows)

    def update_tree(position: np.ndarray, keys: np.ndarray) -> None:
        row_offsets = active_rows * 2 * width
        node = position & (width - 1) | width
        for _ in range(width.bit_length()):
            nodes[row_offsets + node] = keys
            keys = np.minimum(keys, nodes[row_offsets + node ^ 1])
            node >>= 1

    while len(active_rows := active_rows[tree[active_rows, 1] < _NO_KEY]):
        min_keys = tree[active_rows, 1]
        left = active_rows * width + (min_keys & _POSITION_MASK)
        right = next_pos[left]
        token_ids[left], token_ids[right] = min_keys >> _POSITION_BITS, -1
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        update_tree(right, np.full(len(active_rows), _NO_KEY))
        update_tree(left, compute_pair_keys(left))
        # A row's first token is preceded by padding, whose leaf in this row never holds a pair.
        update_tree(prev_pos[left], compute_pair_keys(prev_pos[left]))
    return token_ids.reshape(n_rows, width)


def merge_single_row(
    tokens: list[int], get_pair_rank: Callable[[int, int], int]
) -> list[int]:
    """Merge one long row like ``merge_rows``, in pure Python to avoid NumPy's per-call overhead."""
    width, token_ids = len(tokens), [*tokens, -1]
    next_pos = list(range(1, width + 1))
    prev_pos = [width - 1, *range(width - 1)]

    def compute_pair_key(left: int) -> int:
        return (
            get_pair_rank(token_ids[left], token_ids[next_pos[left]]) << _POSITION_BITS
            | left
        )

    tree = [_NO_KEY] * width + [compute_pair_key(left) for left in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < _NO_KEY:
        rank, left = tree[1] >> _POSITION_BITS, tree[1] & _POSITION_MASK
        right = next_pos[left]
        token_ids[left], token_ids[right] = rank, -1
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for position in (right, left, prev_pos[left]):
            node = width + position
            key = compute_pair_key(position)
            while node and tree[node] != key:
                tree[node] = key
                node, key = node >> 1, min(key, tree[node ^ 1])
    return token_ids[:width]
