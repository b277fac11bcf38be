"""Stored classifier scores: one probability per claim and run, delivered at least once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    struct,
)

from claimsift.functions.scores import is_probability, predicted_label
from claimsift.operators.copies import last_per_key, one_per_key
from claimsift.operators.joins import broadcast_if_small
from claimsift.operators.ordering import with_lag

MAX_RUNS_PER_WINDOW = 10_000

# HyperLogLog sketches with 2**16 registers have a standard error of 0.4 percent.
_SKETCH_BITS = 16


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop scores that are not valid probabilities and deduplicate by run and claim."""
    return one_per_key(scores.where(is_probability()), ["run_id", "id"])


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score for each claim, breaking timestamp ties by the highest ``run_id``."""
    return last_per_key(scores.where(is_probability()), "id", ["scored_at", "run_id"])


def find_prediction_changes(scores: DataFrame) -> DataFrame:
    """Return the scores whose predicted label differs from the same claim's previous prediction."""
    valid_scores = get_valid_scores(scores)
    order = ["scored_at", "run_id"]
    score = struct("run_id", "p_green")
    # After deduplication a claim has at most one row per run, so a plain window is safe when there are few runs.
    if scores.select("run_id").distinct().count() <= MAX_RUNS_PER_WINDOW:
        lagged = valid_scores.withColumn(
            "previous", lag(score).over(Window.partitionBy("id").orderBy(*order))
        )
    else:
        lagged = with_lag(valid_scores, ["id"], order, score, "previous")
    return lagged.where(
        predicted_label() != predicted_label("previous.p_green")
    ).select(
        "id",
        "run_id",
        "p_green",
        predicted_label().alias("predicted"),
        col("previous.run_id").alias("previous_run_id"),
        col("previous.p_green").alias("previous_p_green"),
    )


def coverage_by_run_type(
    scores: DataFrame, runs: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Count valid score deliveries per run type and estimate their distinct claims and applicants."""
    run_types = broadcast_if_small(runs.select("run_id", "run_type"), runs.count())
    delivery_counts = scores.where(is_probability()).groupBy("run_id", "id").count()
    run_stats = (
        delivery_counts.join(
            one_per_key(corpus.select("id", "applicant_id"), "id"), "id", "left"
        )
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("n_deliveries"),
            hll_sketch_agg("id", _SKETCH_BITS).alias("claims"),
            hll_sketch_agg("applicant_id", _SKETCH_BITS).alias("applicants"),
        )
    )
    return (
        run_stats.join(run_types, "run_id")
        .groupBy("run_type")
        .agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            hll_sketch_estimate(hll_union_agg("claims")).alias("n_claims"),
            hll_sketch_estimate(hll_union_agg("applicants")).alias("n_applicants"),
        )
    )
