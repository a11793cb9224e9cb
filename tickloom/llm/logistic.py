"""In-memory logistic regression for training classifiers on bounded samples."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_GRADIENT_TOLERANCE = 1e-5

# Regularize the intercept just enough to keep it finite when all labels are the same.
_INTERCEPT_PENALTY = 1e-3


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature matrix in COO format, with one row per example and the intercept in column 0."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def intercept(cls, num_examples: int) -> SparseFeatures:
        return cls(
            np.arange(num_examples),
            np.zeros(num_examples, int),
            np.ones(num_examples),
            (num_examples, 1),
        )

    def with_dense(self, block: np.ndarray) -> SparseFeatures:
        row, column = np.indices(block.shape)
        return self._with(row.ravel(), column.ravel(), block.ravel(), block.shape[1])

    def with_sets(
        self,
        sizes: np.ndarray,
        indices: np.ndarray,
        width: int,
        scale: np.ndarray | None = None,
    ) -> SparseFeatures:
        """Add `width` multi-hot columns. Row i sets the next `sizes[i]` of `indices` to `scale[i]` (default 1)."""
        row = np.repeat(np.arange(len(sizes)), sizes)
        return self._with(
            row, indices, np.ones(len(row)) if scale is None else scale[row], width
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])

    def _with(
        self, row: np.ndarray, column: np.ndarray, value: np.ndarray, width: int
    ) -> SparseFeatures:
        return SparseFeatures(
            np.concatenate([self.row, row]),
            np.concatenate([self.column, column + self.shape[1]]),
            np.concatenate([self.value, value]),
            (self.shape[0], self.shape[1] + width),
        )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def fit_logistic(
    features: SparseFeatures,
    labels: np.ndarray,
    penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the weights that minimize the sample-weighted log loss plus penalty / 2 * |weights|^2."""
    l2_penalty = np.full(features.shape[1], float(penalty))
    l2_penalty[0] = _INTERCEPT_PENALTY

    def compute_loss(weights: np.ndarray) -> float:
        margins = features.times(weights)
        return (
            np.sum(sample_weight * (np.logaddexp(0, margins) - labels * margins))
            + l2_penalty @ weights**2 / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(sample_weight * (probabilities - labels))
            + l2_penalty * weights
        )
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            break
        curvature = sample_weight * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: features.transposed_times(curvature * features.times(v))
            + l2_penalty * v,
            gradient,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, to a relative residual of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(2 * len(rhs)):
        residual_norm_sq = residual @ residual
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 0.01 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual / residual_norm_sq) * direction
    return solution
