"""Logistic regression on sparse rows, for models fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_logistic(
    starts: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray, size: int,
    *, penalty: float, steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Weights and intercept for rows given as runs of ``features`` and ``values``.

    Row ``i`` is the run from ``starts[i]`` to ``starts[i + 1]``. Labels may be
    probabilities. Accelerated gradient descent on the mean loss with an L2 penalty.
    """
    rows = len(starts) - 1
    used, features = np.unique(features, return_inverse=True)
    owner = np.repeat(np.arange(rows), np.diff(starts))
    # Each weight has a step of its own, so that rare features learn as fast as common ones.
    width = np.bincount(owner, np.abs(values), rows) + 1
    rates = np.append(np.bincount(features, np.abs(values) * width[owner], len(used)), width.sum()) / (4 * rows) + penalty
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weights = np.append(np.zeros(len(used)), np.log(share / (1 - share)))
    ahead = weights.copy()
    for step in range(steps):
        error = logistic(np.bincount(owner, values * ahead[features], rows) + ahead[-1]) - labels
        slope = np.append(np.bincount(features, values * error[owner], len(used)), error.sum()) / rows
        slope[:-1] += penalty * ahead[:-1]
        after = ahead - slope / rates
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    out = np.zeros(size)
    out[used] = weights[:-1]
    return out, float(weights[-1])
