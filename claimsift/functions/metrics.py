"""Binary classification metrics for the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    rint,
    signum,
    try_divide,
    when,
)

# The cells of the confusion matrix, as (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion_matrix_aggs(
    label: Column, prediction: Column, weight: Column | int = 1
) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, weighting each row by ``weight``."""
    return [
        coalesce(
            F.sum(when((label == actual) & (prediction == predicted), weight)), lit(0)
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def quality_metrics() -> dict[str, Column]:
    """Compute precision, recall and F1 from the ``tp``, ``fp`` and ``fn`` columns. Undefined metrics default to 0."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision_score": share(tp, tp + fp),
        "recall_score": share(tp, tp + fn),
        "f1_score": share(2 * tp, 2 * tp + fp + fn),
    }


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the true label. Using the log odds keeps it finite at any margin."""
    wrong_class_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def round_half_even(value: Column, digits: int) -> Column:
    """Round a metric half to even on its exact double value, like Python's ``round``. Supports up to ten decimals.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead, which turns near-ties into ties.
    Scaling can do the same, so its rounding error is recovered from the value's high and low bits as a tiebreaker.
    """
    scale = float(10**digits)
    scaled = value * scale
    upper_bits = value.cast("float").cast("double")
    scaling_error = (upper_bits * scale - scaled) + (value - upper_bits) * scale
    is_apparent_tie = F.abs(scaled - rint(scaled)) == 0.5
    return (
        rint(
            when(is_apparent_tie, scaled + signum(scaling_error) / 4).otherwise(scaled)
        )
        / scale
    )
