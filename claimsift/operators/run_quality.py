"""Evaluation of stored scoring runs against the silver labels."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    min_by,
    pandas_udf,
    struct,
)

from claimsift.functions.flags import get_flag_columns, active_flag_names
from claimsift.functions.metrics import quality_metrics, share
from claimsift.functions.scores import predicted_label, uncertainty_score
from claimsift.operators.evaluation import classification_metrics, fill_missing_metrics
from claimsift.operators.joins import broadcast_if_small
from claimsift.operators.labeling import claim_labels, filter_class, silver_label
from claimsift.operators.ordering import running_sums
from claimsift.operators.scores import get_valid_scores
from claimsift.operators.working_set import filter_split
from claimsift.runtime.workspace import checkpoint
from claimsift.schemas import EVAL, FLAG_PREFIX, LABEL, METRIC_COLUMNS, SEED

RESAMPLES = 20_000


def join_scores_with_labels(
    scores: DataFrame,
    corpus: DataFrame,
    *extra: Column | str,
    prefix: str = FLAG_PREFIX,
) -> DataFrame:
    """Inner-join valid eval scores to the corpus labels and ``extra`` columns, and add ``predicted``."""
    eval_scores = get_valid_scores(filter_split(scores, EVAL)).select(
        "run_id", "id", "p_green"
    )
    return eval_scores.join(
        claim_labels(corpus, *extra, prefix=prefix), "id"
    ).withColumn("predicted", predicted_label())


def metrics_by_run(runs: DataFrame, labeled_scores: DataFrame) -> DataFrame:
    """Return confusion counts and metrics for every run, with zeros for runs that have no labeled scores."""
    return fill_missing_metrics(
        runs, classification_metrics(labeled_scores, by=["run_id"]), "run_id"
    )


def flag_recall(
    scores: DataFrame, corpus: DataFrame, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Compute recall per run and flag over the green claims that have that flag."""
    green_claims = filter_class(silver_label(corpus, prefix))
    flags = active_flag_names(get_flag_columns(corpus, prefix)).alias("flags")
    return (
        join_scores_with_labels(scores, green_claims, flags, prefix=prefix)
        .select("run_id", explode("flags").alias("flag"), "predicted")
        .groupBy("run_id", "flag")
        .agg(count("*").alias("n_green"), F.sum("predicted").alias("n_found"))
        .withColumn("recall_score", share(col("n_found"), col("n_green")))
    )


def metrics_by_threshold(labeled_scores: DataFrame) -> DataFrame:
    """Compute each run's metrics using each of its distinct scores as the threshold above which it predicts 1.

    ``is_best`` marks each run's highest F1, with ties broken by the smallest threshold.
    """
    label_counts = checkpoint(
        labeled_scores.groupBy("run_id", col("p_green").alias("threshold")).agg(
            F.sum(LABEL).alias("green"), F.sum(1 - col(LABEL)).alias("other")
        )
    )
    totals = label_counts.groupBy("run_id").agg(
        F.sum("green").alias("all_green"), F.sum("other").alias("all_other")
    )
    n_runs = totals.count()
    curve = checkpoint(
        running_sums(
            label_counts,
            ["run_id"],
            ["threshold"],
            {"fn": col("green"), "tn": col("other")},
        )
        .join(broadcast_if_small(totals, n_runs), "run_id")
        .withColumns(
            {"tp": col("all_green") - col("fn"), "fp": col("all_other") - col("tn")}
        )
        .withColumns(quality_metrics())
        .select("run_id", "threshold", "tp", "fp", "fn", *METRIC_COLUMNS)
    )
    best_thresholds = curve.groupBy("run_id").agg(
        min_by("threshold", struct(-col("f1_score"), "threshold")).alias("best")
    )
    joined = curve.join(broadcast_if_small(best_thresholds, n_runs), "run_id")
    return joined.withColumn("is_best", col("threshold") == col("best")).drop("best")


def errors_by_band(labeled_scores: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compute each run's error rate per uncertainty band and its cumulative share of errors, highest band first."""
    band = least(floor(n_bands * uncertainty_score()), lit(n_bands - 1)).cast("int")
    counts = labeled_scores.groupBy("run_id", band.alias("band")).agg(
        count("*").alias("n_claims"),
        count_if(col("predicted") != col(LABEL)).alias("n_wrong"),
    )
    run_window = Window.partitionBy("run_id")
    cumulative_errors = F.sum("n_wrong").over(run_window.orderBy(desc("band")))
    return counts.withColumns(
        {
            "error_rate": share(col("n_wrong"), col("n_claims")),
            "caught_share": share(cumulative_errors, F.sum("n_wrong").over(run_window)),
        }
    )


def bootstrap_f1(
    labeled_scores: DataFrame,
    by: Sequence[str] = ("run_id",),
    confidence_level: float = 0.95,
    n_resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute each group's F1 with a percentile bootstrap confidence interval from ``f1_low`` to ``f1_high``.

    F1 depends only on the confusion counts, which are multinomial when rows are resampled with replacement. The
    counts are therefore sampled directly, and the cost beyond one aggregation is independent of the row count.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def compute_interval(tp: int, errors: int, tn: int) -> np.ndarray:
        counts = np.array([tp, errors, tn])
        samples = np.random.default_rng(seed).multinomial(
            counts.sum(), counts / counts.sum(), n_resamples
        )
        f1 = 2 * samples[:, 0] / np.maximum(2 * samples[:, 0] + samples[:, 1], 1)
        return np.quantile(f1, quantiles, method="inverted_cdf")

    @pandas_udf("array<double>")
    def interval_udf(tp: pd.Series, errors: pd.Series, tn: pd.Series) -> pd.Series:
        return pd.Series(map(compute_interval, tp, errors, tn))

    errors = col("fp") + col("fn")
    return (
        classification_metrics(labeled_scores, by=by)
        .withColumn("interval", interval_udf("tp", errors, "tn"))
        .select(
            *by,
            (col("tp") + errors + col("tn")).alias("n_claims"),
            "f1_score",
            col("interval")[0].alias("f1_low"),
            col("interval")[1].alias("f1_high"),
        )
    )
