"""Interpolation weights for n-gram estimates, bucketed by context frequency.

An *event* is a token with its probability estimates: the uniform estimate, then the relative
frequencies of order 1, 2 and so on. Its *bucket* combines the highest order whose context occurs
in training with the log2 of that context's count. Each bucket has its own weights and assigns zero
weight to higher orders, so every mixture is a valid probability distribution.
"""

from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import factorize

COUNT_LEVELS = 64

_OCTAVES = 14
_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-7


class Events(NamedTuple):
    """Mixture model inputs: one bucket and one column of probability estimates per token."""

    buckets: np.ndarray
    estimates: np.ndarray

    @classmethod
    def of(
        cls, ngram_counts: np.ndarray, context_counts: np.ndarray, n_outcomes: int
    ) -> "Events":
        """Build events from per-token n-gram and context counts, with one row per order."""
        estimates = np.empty((len(ngram_counts) + 1, ngram_counts.shape[1]))
        estimates[0] = 1 / n_outcomes
        np.divide(ngram_counts, np.maximum(context_counts, 1), out=estimates[1:])
        buckets = (context_counts[0] > 0) * COUNT_LEVELS
        for order, counts in enumerate(context_counts[1:], start=2):
            np.copyto(
                buckets, order * COUNT_LEVELS + np.frexp(counts)[1], where=counts > 0
            )
        return cls(buckets, estimates)

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return interpolated token probabilities for weights of shape (n_estimates, n_buckets)."""
        return sum(
            weight[self.buckets] * estimate
            for weight, estimate in zip(weights, self.estimates)
        )

    def summary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bin events for fitting; return cell IDs, event counts and summed normalized estimates.

        Only the ratios between an event's estimates affect the weights. Within each bucket, these
        ratios are quantized to powers of two, so the number of cells stays small for any corpus.
        """
        ratios = self.estimates / self.estimates.max(axis=0)
        cell_ids = self.buckets
        for ratio in ratios:
            cell_ids = (
                cell_ids * _OCTAVES
                + 1
                - np.frexp(np.maximum(ratio, 2.0 ** (1 - _OCTAVES)))[1]
            )
        unique_ids, inverse = factorize(cell_ids)
        inverse = inverse.astype(np.intp)
        return (
            unique_ids,
            np.bincount(inverse),
            np.array([np.bincount(inverse, ratio) for ratio in ratios]),
        )


def fit_weights(
    cell_ids: np.ndarray, event_counts: np.ndarray, estimate_sums: np.ndarray
) -> np.ndarray:
    """Fit maximum-likelihood weights to the binned events by expectation-maximization.

    Each bucket is smoothed with one pseudo-count, distributed like the pooled events of its order,
    so empty buckets still get sensible weights. The likelihood never decreases between iterations.
    """
    n_estimates = len(estimate_sums)
    buckets = cell_ids // _OCTAVES**n_estimates
    n_buckets = n_estimates * COUNT_LEVELS
    order_mask = np.triu(np.ones((n_estimates, n_estimates)))
    expected_counts = np.zeros((n_estimates, n_buckets))
    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        order_counts = (
            expected_counts.reshape(n_estimates, n_estimates, -1).sum(axis=2)
            + order_mask
        )
        weights = expected_counts + np.repeat(
            order_counts / order_counts.sum(axis=0), COUNT_LEVELS, axis=1
        )
        weights /= weights.sum(axis=0)
        terms = weights[:, buckets] * estimate_sums
        mixture = terms.sum(axis=0)
        prev_log_likelihood = log_likelihood
        log_likelihood = event_counts @ np.log(mixture)
        if log_likelihood - prev_log_likelihood <= _TOLERANCE * event_counts.sum():
            break
        expected_counts = np.array(
            [
                np.bincount(buckets, event_counts * term / mixture, n_buckets)
                for term in terms
            ]
        )
    return weights
