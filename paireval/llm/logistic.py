"""Logistic regression on a bounded sample, for the corpus classifiers."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 300
_GRADIENT_TOLERANCE = 1e-2
_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SparseIndicatorMatrix:
    """A sparse COO matrix whose entries equal their column's ``scale``; duplicates are summed."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int
    scale: np.ndarray

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @property
    def shape(self) -> tuple[int, int]:
        """The number of rows and columns."""
        return self.n_rows, len(self.scale)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, (weights * self.scale)[self.columns], self.n_rows)

    def __rmatmul__(self, values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.columns, values[self.rows], len(self.scale)) * self.scale
        )


Features = np.ndarray | SparseIndicatorMatrix


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts log-odds."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: Features) -> np.ndarray:
        return features @ self.weights + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: Features,
    labels: np.ndarray,
    *,
    importance: np.ndarray | float = 1.0,
    offsets: np.ndarray | float = 0.0,
    penalty: float = 1.0,
    intercept_penalty: float = 0.01,
    non_negative: bool = False,
) -> LinearModel:
    """Minimise the total log loss plus ``penalty / 2`` times the squared L2 norm of the weights.

    ``importance`` holds the sample weights, and ``offsets`` are fixed terms added to the log-odds.
    The solver is spectral projected gradient (Birgin, Martínez and Raydan, 2000), which supports
    non-negativity constraints on the weights. Empty input produces an all-zero model.
    """
    n_weights = features.shape[1]
    penalties = np.append(np.full(n_weights, penalty), intercept_penalty)
    lower_bounds = np.append(
        np.full(n_weights, 0.0 if non_negative else -np.inf), -np.inf
    )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ params[:-1] + params[-1] + offsets
        losses = importance * (np.logaddexp(0, log_odds) - labels * log_odds)
        residuals = importance * (sigmoid(log_odds) - labels)
        gradient = np.append(residuals @ features, residuals.sum()) + penalties * params
        return losses.sum() + penalties @ params**2 / 2, gradient

    params, step_size = np.zeros(n_weights + 1), 1 / (len(labels) + 1)
    loss, gradient = compute_loss_and_gradient(params)
    loss_history = [loss]
    for _ in range(_MAX_ITERATIONS):
        if (
            np.abs(np.maximum(params - gradient, lower_bounds) - params).max()
            < _GRADIENT_TOLERANCE
        ):
            break
        step = np.maximum(params - step_size * gradient, lower_bounds) - params
        loss, next_gradient = compute_loss_and_gradient(params + step)
        curvature = step @ (next_gradient - gradient)
        if loss >= max(loss_history[-_HISTORY_SIZE:]) or curvature <= 0:
            step_size /= 4
            continue
        params, gradient, step_size = (
            params + step,
            next_gradient,
            step @ step / curvature,
        )
        loss_history.append(loss)
    return LinearModel(params[:-1], float(params[-1]))
