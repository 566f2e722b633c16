"""Logistic regression on sparse rows, and Platt calibration of its scores."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_sparse(row: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, columns: int, steps: int = 80, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept that maximise the penalised likelihood (Adam on all rows).

    Columns are scaled to a like spread while fitting; the weights returned
    apply to the raw values.
    """
    n = len(label)
    scale = 1 / (np.sqrt(np.bincount(column, value**2, columns) / n) + 1e-4)
    value = value * scale[column]
    w, b = np.zeros(columns), 0.0
    mean, spread = np.zeros(columns + 1), np.zeros(columns + 1)
    for step in range(1, steps + 1):
        error = sigmoid(np.bincount(row, value * w[column], n) + b) - label
        gradient = np.append(np.bincount(column, value * error[row], columns) / n + penalty * w, error.mean())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w * scale, float(b)


def platt(score: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Newton's method).

    Labels are pulled a little towards the middle and steps are kept short, so
    that perfectly separated scores still give finite values.
    """
    good, bad = label.sum(), len(label) - label.sum()
    target = np.where(label > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([score / (score.std() + 1e-9), np.ones(len(score))], 1)
    theta = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ theta)
        move = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), x.T @ (p - target) + 1e-2 * theta)
        theta = theta - move / max(1.0, np.abs(move).max())
    return float(theta[0] / (score.std() + 1e-9)), float(theta[1])
