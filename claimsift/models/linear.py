"""The fitted baseline classifier."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LinearModel:
    """Models the log odds of the green label as ``intercept`` plus the dot product of ``weights`` and the features."""

    intercept: float
    weights: tuple[float, ...]


@dataclass(frozen=True)
class FittedModel(LinearModel):
    """A linear model with its training metadata."""

    n_train: int
    iterations: int
    converged: bool
