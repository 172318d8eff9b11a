"""Gradient descent optimisation."""

from collections.abc import Callable, Sequence

import numpy as np

Weights = Sequence[np.ndarray]


def optimize_adam(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> list[np.ndarray]:
    """Return the weights after ``steps`` of Adam (Kingma and Ba, 2015).

    The learning rate decays linearly from ``rate`` towards zero.
    """
    weights = [np.array(weight, np.float64) for weight in weights]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for weight, grad, m, v in zip(
            weights, gradient_fn(weights), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights
