"""Gradient descent for small models fitted on bounded samples."""

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


def minimize(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    decay: float,
) -> None:
    """Optimize `weights` in place using Adam with weight `decay` and a learning `rate` annealed linearly to zero."""
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = rate * (1 - (step - 1) / steps)
        for param, grad, first_moment, second_moment in zip(
            weights, grad_fn(), first_moments, second_moments, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SCALE_MOMENTUM) * (grad**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-8
            param -= step_size * (
                first_moment / (1 - _MOMENTUM**step) / denom + decay * param
            )
