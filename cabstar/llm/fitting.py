"""Training utilities for this package's small models: bounded sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_SAMPLE_HASH_RANGE = 1 << 40
_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_LINE_SEARCH_STEPS = 40


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows by a hash of their values, added as ``lot``.

    The sample is independent of partitioning. Rows are filtered before the shuffle, so each task
    emits only about its share of the sample.
    """
    fraction = min(1.0, max_rows / max(df.count(), 1))
    hashed = df.withColumn(
        "lot", F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    )
    return (
        hashed.filter(F.col("lot") < fraction * _SAMPLE_HASH_RANGE)
        .distinct()
        .orderBy("lot")
        .limit(max_rows)
    )


def minimize(
    objective: Objective, num_params: int, max_iter: int, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. `objective` returns its value and gradient."""
    x = np.zeros(num_params)
    value, gradient = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        grad_diff = new_gradient - gradient
        if value - new_value <= tolerance * abs(value) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
