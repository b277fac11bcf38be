"""Predicted labels and uncertainty scores derived from the probability of the green class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def is_probability(probability_column: str = "p_green") -> Column:
    """Check that the value is in [0, 1]. NaN fails the check because Spark orders it above every number."""
    return col(probability_column).between(0.0, 1.0)


def predicted_label(probability_column: str = "p_green") -> Column:
    """Return 1 if the probability is strictly greater than 0.5, else 0."""
    return (col(probability_column) > 0.5).cast("int")


def uncertainty_score(probability_column: str = "p_green") -> Column:
    """Return 1 at a probability of 0.5, decreasing linearly to 0 at either extreme. Invalid probabilities yield null."""
    return when(
        is_probability(probability_column),
        1.0 - 2.0 * F.abs(col(probability_column) - 0.5),
    )


def uncertainty_sort_key(uncertainty_column: str = "u") -> Column:
    """Return an ascending sort key that puts the highest uncertainty first, and null and NaN last."""
    return coalesce(-col(uncertainty_column), lit(float("nan")))
