"""Helpers for referencing columns and controlling their evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def quoted(name: str) -> str:
    """Quote ``name`` so that it resolves to a top-level column even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def with_optimizer_barrier(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that the optimizer cannot inline it into downstream filters."""
    return explode(array(expression))
