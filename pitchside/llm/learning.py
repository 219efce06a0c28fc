"""Shared training utilities for the small models in this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import TypeVar

import numpy as np

Weights = dict[str, np.ndarray]
Batch = TypeVar("Batch")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimize_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights, Batch], Weights],
    batches: Iterable[Batch],
    rate: float,
) -> Weights:
    """Update the weights in place with one Adam step (Kingma and Ba, 2015) per batch."""
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step, batch in enumerate(batches, start=1):
        step_size = rate * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for name, grad in gradient_fn(weights, batch).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.001 * (grad * grad - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
