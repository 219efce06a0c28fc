"""A factorisation machine (Rendle, 2010) for binary classification on sparse features.

Each feature has a linear weight and a latent factor vector, and each pairwise interaction is the
dot product of two such vectors. The sum over all pairs equals half the difference between the
squared sum and the sum of squares, so scoring a row is linear in its number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from pitchside.llm.learning import Weights, optimize_adam, sigmoid

# L2 penalty. Keeps interaction terms from blowing up on rows unlike the training sample.
REGULARIZATION = 0.01


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``count`` rows and no duplicate entries."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum an array of per-entry values by row."""
        return np.bincount(self.rows, entries, self.count)


def logits(weights: Weights, features: SparseFeatures) -> np.ndarray:
    """Return the log-odds of class 1 for each row."""
    return _forward(weights, features)[0]


def fit(
    batches: Sequence[tuple[SparseFeatures, np.ndarray]],
    n_features: int,
    rank: int,
    steps: int,
    seed: int,
) -> Weights:
    """Fit the model by minimising L2-regularised log loss on ``(features, labels)`` batches."""
    rng = np.random.default_rng(seed)
    weights = {
        "bias": np.zeros(1),
        "linear": np.zeros(n_features),
        "factors": rng.normal(0, 0.01 if batches else 0, (rank, n_features)),
    }

    def compute_regularised_gradient(
        params: Weights, batch: tuple[SparseFeatures, np.ndarray]
    ) -> Weights:
        gradients = compute_gradient(params, *batch)
        for name in ("linear", "factors"):
            gradients[name] += REGULARIZATION * params[name]
        return gradients

    batch_iter = (
        batches[step % len(batches)] for step in range(steps if batches else 0)
    )
    return optimize_adam(weights, compute_regularised_gradient, batch_iter, rate=0.03)


def compute_gradient(
    weights: Weights, features: SparseFeatures, labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean log loss with respect to the weights."""
    scores, factor_sums = _forward(weights, features)
    errors = (sigmoid(scores) - labels) / features.count
    entry_grads = errors[features.rows] * features.values

    def column_sums(entries: np.ndarray) -> np.ndarray:
        return np.bincount(features.columns, entries, len(weights["linear"]))

    squared_sum_grads = np.stack(
        [column_sums(entry_grads * total[features.rows]) for total in factor_sums]
    )
    return {
        "bias": errors.sum(keepdims=True),
        "linear": column_sums(entry_grads),
        "factors": squared_sum_grads
        - weights["factors"] * column_sums(entry_grads * features.values),
    }


def _forward(
    weights: Weights, features: SparseFeatures
) -> tuple[np.ndarray, np.ndarray]:
    columns = features.columns
    values = features.values
    factor_sums = np.stack(
        [features.row_sums(factor[columns] * values) for factor in weights["factors"]]
    )
    sum_of_squares = features.row_sums(
        (weights["factors"] ** 2).sum(axis=0)[columns] * values**2
    )
    linear = weights["bias"] + features.row_sums(weights["linear"][columns] * values)
    return linear + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2, factor_sums
