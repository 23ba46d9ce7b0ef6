"""Ridge logistic regression on soft targets, for training sets of bounded size."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 25
_CONJUGATE_STEPS = 20
_HALVINGS = 20
_TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, matrix: np.ndarray) -> "SparseRows":
        return cls(*np.nonzero(matrix), matrix[np.nonzero(matrix)], matrix.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns] * self.values, self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
    l2_penalty: np.ndarray | float,
) -> np.ndarray:
    """Fit logistic regression weights, using `counts` as sample weights.

    The weights are regularized towards `initial_weights` with strength `l2_penalty`, measured in rows.
    Newton steps are solved by conjugate gradients, so the cost is linear in the number of non-zero entries.
    """

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        return (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + np.sum(l2_penalty * (weights - initial_weights) ** 2) / 2
        )

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(features.times(weights))
        rmatvec = features.transposed().times
        gradient = rmatvec(counts * (probs - targets)) + l2_penalty * (
            weights - initial_weights
        )
        curvature = counts * probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda vector: rmatvec(curvature * features.times(vector))
            + l2_penalty * vector,
            -gradient,
        )

    weights, loss = initial_weights, compute_loss(initial_weights)
    for _ in range(_NEWTON_STEPS):
        step, previous_loss = compute_newton_step(weights), loss
        for candidate in (
            weights + step / 2**halvings for halvings in range(_HALVINGS)
        ):
            if (loss := compute_loss(candidate)) <= previous_loss:
                weights = candidate
                break
        if previous_loss - loss <= _TOLERANCE * previous_loss:
            break
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve `matvec(x) = rhs` for a positive definite linear operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_STEPS):
        if (residual_norm_sq := residual @ residual) <= _TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
