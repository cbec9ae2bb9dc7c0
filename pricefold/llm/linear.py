"""Linear models small enough to fit in one process."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def fit_logistic(matrix: np.ndarray, target: np.ndarray, penalty: float, steps: int = 300) -> np.ndarray:
    """Weights of an L2-penalised logistic regression, last column the bias,
    by accelerated gradient descent."""
    matrix = np.c_[matrix, np.ones(len(matrix), matrix.dtype)]
    return _descend(lambda weights: matrix @ weights, lambda errors: matrix.T @ errors, matrix.shape[1], target, penalty, steps)


def fit_sparse_logistic(rows: np.ndarray, columns: np.ndarray, width: int, target: np.ndarray, penalty: float,
                        steps: int = 300) -> np.ndarray:
    """As fit_logistic, for a matrix with `width` columns given by the places
    of its ones; places that repeat add up."""
    rows, columns = np.r_[rows, np.arange(len(target))], np.r_[columns, np.full(len(target), width)]
    return _descend(lambda weights: np.bincount(rows, weights[columns], len(target)),
                    lambda errors: np.bincount(columns, errors[rows], width + 1), width + 1, target, penalty, steps)


def _descend(forward: Callable, back: Callable, width: int, target: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """`forward` and `back` multiply by the matrix and by its transpose."""
    probe = np.ones(width, np.float32)
    for _ in range(20):  # largest curvature
        probe = back(forward(probe))
        size = np.linalg.norm(probe)
        probe /= size
    pace = np.float32(1 / (size / 4 + penalty))
    weights = ahead = np.zeros(width, np.float32)
    damp = np.r_[np.full(width - 1, penalty), 0].astype(np.float32)
    for step in range(steps):
        slope = back(1 / (1 + np.exp(-forward(ahead))) - target) + damp * ahead
        new = ahead - pace * slope
        ahead = new + np.float32(step / (step + 3)) * (new - weights)
        weights = new
    return weights
