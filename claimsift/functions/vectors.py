"""Validation and arithmetic for embedding arrays."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    exp,
    from_json,
    lit,
    when,
    zip_with,
)


def _all_finite(vector: Column) -> Column:
    # array_contains returns null, not false, if the array has a null element, so one call rules out both NaN and null.
    has_no_missing = ~array_contains(vector, lit(math.nan).cast("float"))
    return (
        has_no_missing
        & (array_min(vector) > -math.inf)
        & (array_max(vector) < math.inf)
    )


def is_valid_vector(vector: Column, width: int) -> Column:
    """Check that the array contains exactly ``width`` finite values. Never returns null."""
    return coalesce((array_size(vector) == width) & _all_finite(vector), lit(False))


def vector_invalid_reason(vector: Column, width: int) -> Column:
    """Return why the vector cannot be scored (``missing``, ``wrong_width`` or ``not_finite``), or null if valid."""
    return (
        when(vector.isNull(), "missing")
        .when(array_size(vector) != width, "wrong_width")
        .when(~is_valid_vector(vector, width), "not_finite")
    )


def vector_literal(values: Sequence[float]) -> Column:
    """Build a literal array of doubles, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def dot(vector: Column, weights: Column) -> Column:
    """Compute the dot product in double precision."""
    products = zip_with(
        vector, weights, lambda element, weight: element.cast("double") * weight
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-margin))
