"""Gradient-boosted decision trees for binary classification, with monotonic constraints."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``ridge`` is an L2 penalty that shrinks low-weight leaves."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.25
    n_bins: int = 64
    min_leaf_rows: int = 2
    ridge: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, flattened into arrays with one row per tree.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``, and a sample goes to the right child if
    its ``feature`` exceeds the ``threshold``. Unsplit nodes have an infinite threshold.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, vectorized over all rows and trees at each level."""
        n_trees, n_internal_nodes = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(features, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _logistic(
            self.prior + self.leaf_value[tree, node - n_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit an ensemble by minimizing logistic loss, with one Newton step per tree.

    ``monotone_constraints`` holds 1 for a feature that may only raise the probability, -1 for
    one that may only lower it, and 0 for an unconstrained one. With no training rows, every
    predicted probability is 0.5.
    """
    bin_edges = [_compute_bin_edges(values, config.n_bins) for values in features.T]
    bins = np.stack(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, features.T)
        ],
        axis=1,
    )
    shape = (config.n_trees, 2**config.depth - 1)
    model = BoostedTrees(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        feature=np.zeros(shape, np.intp),
        threshold=np.full(shape, np.inf),
        leaf_value=np.zeros((config.n_trees, 2**config.depth)),
    )
    margin = np.full(len(labels), model.prior)
    for tree in range(config.n_trees):
        probs = _logistic(margin)
        grad_stats = np.stack(
            [labels - probs, probs * (1 - probs), np.ones(len(labels))]
        )
        node_stack = [(0, np.arange(len(labels)), (-np.inf, np.inf))]
        while node_stack:
            node, rows, bounds = node_stack.pop()
            if node >= shape[1]:
                value, _ = _newton_step(grad_stats[:, rows].sum(axis=1), bounds, config)
                model.leaf_value[tree, node - shape[1]] = config.learning_rate * value
                margin[rows] += config.learning_rate * value
                continue
            split = _find_best_split(
                bins[rows], grad_stats[:, rows], bounds, monotone_constraints, config
            )
            if split is None:
                node_stack.append((2 * node + 1, rows, bounds))
                continue
            feature, split_bin, midpoint = split
            model.feature[tree, node], model.threshold[tree, node] = (
                feature,
                bin_edges[feature][split_bin],
            )
            # Enforce monotonicity: leaf values under a constrained split must not cross the midpoint.
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}
            left_bounds, right_bounds = child_bounds[monotone_constraints[feature]]
            right_mask = bins[rows, feature] > split_bin
            node_stack += [
                (2 * node + 1, rows[~right_mask], left_bounds),
                (2 * node + 2, rows[right_mask], right_bounds),
            ]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Choose bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    quantiles = np.quantile(values, np.linspace(0, 1, n_bins // 2, endpoint=False)[1:])
    quantile_indices = np.searchsorted(midpoints, quantiles).clip(
        max=len(midpoints) - 1
    )
    return midpoints[
        np.union1d(quantile_indices, np.argsort(np.diff(distinct))[-(n_bins // 2) :])
    ]


def _newton_step(
    grad_stats: np.ndarray, bounds: tuple[float, float], config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal bounded leaf value and its loss reduction, given summed gradient stats."""
    residual = grad_stats[0]
    hessian = grad_stats[1] + config.ridge
    value = np.clip(residual / hessian, *bounds)
    return value, residual * value - hessian * value**2 / 2


def _find_best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    bounds: tuple[float, float],
    monotone_constraints: np.ndarray,
    config: BoostingConfig,
) -> tuple[int, int, float] | None:
    """Return the best split's feature, last left bin and mean child value, or None if no gain."""
    shape = (len(monotone_constraints), config.n_bins)
    flat_indices = (bins + np.arange(shape[0]) * shape[1]).ravel()
    histograms = [
        np.bincount(flat_indices, np.repeat(stat, shape[0]), np.prod(shape))
        for stat in grad_stats
    ]
    left_stats = np.reshape(histograms, (3, *shape)).cumsum(axis=2)
    right_stats = left_stats[:, :, -1:] - left_stats
    left_value, left_gain = _newton_step(left_stats, bounds, config)
    right_value, right_gain = _newton_step(right_stats, bounds, config)
    is_valid_split = np.minimum(left_stats[2], right_stats[2]) >= config.min_leaf_rows
    is_valid_split &= monotone_constraints[:, None] * (right_value - left_value) >= 0
    gain = np.where(is_valid_split, left_gain + right_gain - left_gain[:, -1:], 0)
    best = np.unravel_index(gain.argmax(), shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gain[best] > 1e-9
        else None
    )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
