"""Precision, recall and F1 for the positive class (label 1), and run records for logging them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from claimsift.functions.metrics import (
    CONFUSION_CELLS,
    confusion_matrix_aggs,
    quality_metrics,
    round_half_even,
)
from claimsift.schemas import LABEL, METRIC_COLUMNS


def classification_metrics(
    df: DataFrame,
    label: str = LABEL,
    pred: str = "predicted",
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute confusion matrix counts, precision, recall and F1 per group. Undefined metrics are 0."""
    confusion_aggs = confusion_matrix_aggs(
        col(label), col(pred), col(weight) if weight else 1
    )
    return df.groupBy(*by).agg(*confusion_aggs).withColumns(quality_metrics())


def precision(df: DataFrame, label: str = LABEL, pred: str = "predicted") -> DataFrame:
    """Return the fraction of rows predicted green that are labelled green, as a single row."""
    return classification_metrics(df, label, pred).select("precision_score")


def recall(df: DataFrame, label: str = LABEL, pred: str = "predicted") -> DataFrame:
    """Return the fraction of rows labelled green that are predicted green, as a single row."""
    return classification_metrics(df, label, pred).select("recall_score")


def f1_score(df: DataFrame, label: str = LABEL, pred: str = "predicted") -> DataFrame:
    """Return the harmonic mean of precision and recall, as a single row."""
    return classification_metrics(df, label, pred).select("f1_score")


def fill_missing_metrics(groups: DataFrame, metrics: DataFrame, key: str) -> DataFrame:
    """Left join ``metrics`` to ``groups``, filling missing counts and metrics with 0."""
    return groups.join(metrics, key, "left").fillna(
        0, [*CONFUSION_CELLS, *METRIC_COLUMNS]
    )


def round_metrics(df: DataFrame, digits: int = 4) -> DataFrame:
    """Round precision, recall and F1 half to even, based on their exact values."""
    return df.withColumns(
        {name: round_half_even(col(name), digits) for name in METRIC_COLUMNS}
    )


def build_run_record(
    metrics: DataFrame,
    run_type: Column | str = "baseline",
    timestamp: Column | datetime | None = None,
) -> DataFrame:
    """Build log records with a second-precision timestamp, the run type and the metrics rounded to four decimals.

    ``timestamp`` is a datetime or a string column. It defaults to the local time of this call.
    """
    logged_at = (
        timestamp
        if isinstance(timestamp, Column)
        else lit(f"{timestamp or datetime.now():%Y-%m-%d %H:%M:%S}")
    )
    record = metrics.select(
        logged_at.alias("logged_at"), lit(run_type).alias("run_type"), *METRIC_COLUMNS
    )
    return round_metrics(record)
