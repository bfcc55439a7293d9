"""Numerical routines shared by the small models."""

from collections.abc import Callable

import numpy as np


def sigmoid(logit):
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int = 500,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Minimize an objective with Adam, decaying the learning rate to zero. Deterministic."""
    params = initial_params.astype(float)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        params -= learning_rate * (1 - step / steps) * direction
    return params
