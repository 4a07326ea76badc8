"""From the values that a model gives to scores between 0 and 1."""

from __future__ import annotations

import numpy as np


def fit_logistic(values: np.ndarray, yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    """Weights (the last one for a constant) of a logistic regression in which both classes weigh the same.

    ``values`` has a row per distinct input and a column per feature; ``yes``
    and ``no`` count how often each class had it. Without both classes every
    score is 0.5 at most.
    """
    x = np.column_stack([values, np.ones(len(values))])
    beta = np.zeros(x.shape[1])
    if not yes.sum() or not no.sum():
        return beta
    weight = np.concatenate([yes / yes.sum(), no / no.sum()])
    x, y = np.vstack([x, x]), np.repeat([1.0, 0.0], len(values))
    ridge = np.diag([1e-3] * (x.shape[1] - 1) + [1e-6])

    def loss(beta: np.ndarray) -> float:
        return float(weight @ np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ beta)) + beta @ ridge @ beta / 2)

    for _ in range(100):
        p = logistic(x @ beta)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, (weight * (y - p)) @ x - ridge @ beta)
        # Newton's step may overshoot where classes lie apart: it is halved until it helps.
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step /= 2
        beta = beta + step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
