"""Activation functions and the Adam optimizer shared by the small neural networks."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the first axis."""
    probs = np.exp(logits - logits.max(axis=0))
    probs /= probs.sum(axis=0)
    return probs


def optimize_adam(
    weights: Weights, grad_fn: Callable[[], Weights], n_steps: int, lr: float
) -> None:
    """Update ``weights`` in place with Adam, clipping gradients and decaying ``lr`` to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, n_steps + 1):
        grads = grad_fn()
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        step_size = lr * (1 - (step - 1) / n_steps)
        step_size *= np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        for name, grad in grads.items():
            grad = grad / max(1, grad_norm / _MAX_GRADIENT_NORM)
            first_moments[name] += (1 - _MEAN_DECAY) * (grad - first_moments[name])
            second_moments[name] += (1 - _SQUARE_DECAY) * (
                grad**2 - second_moments[name]
            )
            weights[name] -= (
                float(step_size)
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
