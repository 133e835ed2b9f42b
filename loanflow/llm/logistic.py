"""Logistic regression on a bounded sample, with soft labels and an optional quadratic penalty."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format, with the operations ``fit_logistic`` needs."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @property
    def dtype(self) -> np.dtype:
        return self.values.dtype

    def __abs__(self) -> Self:
        return replace(self, values=np.abs(self.values))

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def sum(self, axis: int) -> np.ndarray:
        return np.bincount(
            self.rows if axis else self.columns, self.values, self.shape[1 - axis]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    ridge: float | np.ndarray,
    penalty: np.ndarray | SparseMatrix | None = None,
    non_negative: bool = False,
) -> tuple[np.ndarray, float]:
    """Fit a model to ``targets`` in [0, 1] and return the weights ``w`` and the intercept.

    Minimises the total log loss plus half of ``sum(ridge * w**2) + w @ penalty @ w`` using
    accelerated projected gradient descent. Each weight's step size is the inverse of a bound on its
    curvature, so rare features converge as fast as common ones. A pseudocount of 0.5 per class
    keeps the intercept finite when a class is missing or the input is empty.
    """
    magnitudes = abs(features)
    row_sums = magnitudes.sum(axis=1) + 1
    curvature = row_sums @ magnitudes / 4 + ridge
    if penalty is not None:
        curvature = curvature + abs(penalty).sum(axis=1)
    curvature = np.append(curvature, (row_sums.sum() + 1) / 4)
    params = lookahead = np.zeros(len(curvature))
    for step in range(_MAX_ITERATIONS):
        weights = lookahead[:-1].astype(features.dtype)
        intercept = lookahead[-1]
        residuals = sigmoid(features @ weights + intercept) - targets
        gradient = residuals.astype(features.dtype) @ features + ridge * weights
        if penalty is not None:
            gradient = gradient + penalty @ weights
        next_params = (
            lookahead
            - np.append(gradient, residuals.sum() + sigmoid(intercept) - 0.5)
            / curvature
        )
        if non_negative:
            next_params[:-1] = np.maximum(next_params[:-1], 0)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])
