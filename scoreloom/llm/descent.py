"""Gradient descent for the small linear models."""

from collections.abc import Callable

import numpy as np


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities with an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    steps: int,
    rate: float,
    floor: float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying `rate` linearly to zero and keeping parameters >= `floor`."""
    params = initial.astype(np.float64)
    avg_grad = np.zeros(len(initial))
    avg_sq_grad = np.zeros(len(initial))
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.95 * avg_sq_grad + 0.05 * grad * grad
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(params - rate * (1 - step / steps) * direction, floor)
    return params
