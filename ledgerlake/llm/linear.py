"""A small logistic regression for models that are fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights, the last one the intercept, that minimise mean log-loss plus ``penalty/2 * |w|^2``.

    Accelerated gradient descent with the step size that the data's largest singular value allows.
    """
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    step = 1.0 / (0.3 * np.linalg.norm(x @ v) ** 2 / len(x) + penalty)
    shrink = np.full(x.shape[1], penalty, np.float32)
    shrink[-1] = 0
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        new = ahead - step * (x.T @ (sigmoid(x @ ahead) - y) / len(x) + shrink * ahead)
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w.astype(np.float32)


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return sigmoid(x @ w[:-1] + w[-1])
