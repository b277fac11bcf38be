"""Fit the baseline logistic regression with MLlib and score it with column expressions."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from claimsift.functions.scores import predicted_label, uncertainty_score
from claimsift.functions.vectors import vector_literal, dot, is_valid_vector, sigmoid
from claimsift.models.linear import FittedModel, LinearModel
from claimsift.runtime.workspace import cached
from claimsift.schemas import LABEL

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000
PARALLEL_FITS = 8

# Tighter than MLlib's default, since small weight changes reorder claims with probabilities near 0.5. A much tighter
# tolerance makes the line search waste dozens of passes on improvements below double precision.
_TOLERANCE = 1e-7
_MIN_ROWS_PER_TASK = 2_500
# MLlib caches each task's vectors as one block of doubles; this caps the block at about 128 MB.
_MAX_VALUES_PER_TASK = 2**24
# Each running fit holds its own copy of the training data, so fits only run concurrently when cores would be idle.
_TARGET_ROWS_PER_CORE = 250_000


class MissingClassError(ValueError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True, eq=False)
class FitVariant:
    """Settings for one of several fits on the same table: label column, inverse regularization strength, row filter."""

    label: str = LABEL
    c: float = 1.0
    rows: Column = field(default_factory=lambda: lit(True))

    def __post_init__(self) -> None:
        if not self.c > 0:
            raise ValueError(f"c must be positive, not {self.c}")


def fit_classifier(
    df: DataFrame,
    features: str = "embedding",
    label: str = LABEL,
    c: float = 1.0,
    max_iter: int = MAX_ITERATIONS,
    weight: str | None = None,
) -> FittedModel:
    """Fit a logistic regression minimizing ``c`` times the total log loss plus half the squared L2 norm of its weights.

    The intercept is not regularized and features are not standardized. ``weight`` names an optional sample weight
    column; the default weight is 1. Raises ``MissingClassError`` unless both classes are present.
    """
    return fit_variants(df, {label: FitVariant(label, c)}, features, max_iter, weight)[
        label
    ]


def fit_variants[K](
    df: DataFrame,
    variants: Mapping[K, FitVariant],
    features: str = "embedding",
    max_iter: int = MAX_ITERATIONS,
    weight: str | None = None,
    skip_missing_class: bool = False,
) -> dict[K, FittedModel]:
    """Fit one model per variant as in ``fit_classifier``, caching the input so ``df`` is computed only once.

    A variant missing a class raises ``MissingClassError``, or is omitted from the result with ``skip_missing_class``.
    """
    spark = df.sparkSession
    targets = {key: f"target{index}" for index, key in enumerate(variants)}
    label_exprs = [
        when(variant.rows, col(variant.label)).alias(targets[key])
        for key, variant in variants.items()
    ]
    row_weight = col(weight) if weight else lit(1)

    with cached(
        df.select(
            col(features).alias("vector"), row_weight.alias("weight"), *label_exprs
        )
    ) as train_df:
        size_exprs = [
            count("*").alias("n_rows"),
            F.sum(array_size("vector")).alias("n_numbers"),
        ]
        stats = train_df.agg(*size_exprs, *map(_class_sizes, targets.values())).first()
        invalid_variants = {
            key: stats[target]
            for key, target in targets.items()
            if not all(stats[target])
        }
        if invalid_variants and not skip_missing_class:
            raise MissingClassError(
                f"training needs both labels, but the rows with 0 and with 1 number {invalid_variants}"
            )

        n_cores = spark.sparkContext.defaultParallelism
        coalesced_df = train_df.coalesce(
            _choose_num_partitions(stats["n_rows"], stats["n_numbers"] or 0, n_cores)
        )

        def fit_variant(key: K) -> FittedModel:
            return _fit(
                coalesced_df,
                targets[key],
                stats[targets[key]],
                variants[key].c,
                max_iter,
            )

        trainable_keys = [key for key in variants if key not in invalid_variants]
        parallelism = n_cores * _TARGET_ROWS_PER_CORE // max(stats["n_rows"], 1)
        with ThreadPoolExecutor(min(max(parallelism, 1), PARALLEL_FITS)) as pool:
            futures = {
                key: pool.submit(inheritable_thread_target(spark)(fit_variant), key)
                for key in trainable_keys
            }
        return {key: future.result() for key, future in futures.items()}


def _choose_num_partitions(n_rows: int, n_values: int, n_cores: int) -> int:
    """Choose one partition per core, or fewer for small inputs. Add task waves only to limit partition size.

    Every task sends a result to the driver on each iteration, and its size does not depend on the task's row count.
    """
    n_waves = max(math.ceil(n_values / (n_cores * _MAX_VALUES_PER_TASK)), 1)
    return min(1 + math.ceil(n_rows / _MIN_ROWS_PER_TASK), n_waves * n_cores)


def _class_sizes(target: str) -> Column:
    size_exprs = [
        f"coalesce(sum(weight) FILTER (WHERE {target} = {label}), 0)"
        for label in (0, 1)
    ]
    return expr(f"array({', '.join(size_exprs)}) AS {target}")


def _fit(
    train_df: DataFrame, target: str, class_sizes: list[int], c: float, max_iter: int
) -> FittedModel:
    n_train = sum(class_sizes)
    estimator = LogisticRegression(
        family="binomial",
        labelCol=target,
        weightCol="weight",
        # MLlib averages the loss instead of summing it, so divide the penalty by the number of rows.
        regParam=1 / (c * n_train),
        standardization=False,
        maxIter=max_iter,
        # Weaker regularization flattens the objective, so the same gradient is further from the optimum.
        tol=_TOLERANCE / max(c, 1),
    )
    model = estimator.fit(
        train_df.where(isnotnull(target)).withColumn(
            "features", array_to_vector("vector")
        )
    )
    iterations = model.summary.totalIterations
    converged = iterations < max_iter
    outcome, level = (
        ("converged", logging.INFO)
        if converged
        else ("did not converge", logging.WARNING)
    )
    log.log(
        level, "The fit on %d rows %s in %d iterations", n_train, outcome, iterations
    )
    return FittedModel(
        model.intercept,
        tuple(model.coefficients.toArray().tolist()),
        n_train,
        iterations,
        converged,
    )


def log_odds(model: LinearModel, features: str = "embedding") -> Column:
    return model.intercept + dot(col(features), vector_literal(model.weights))


def predict_probability(
    df: DataFrame,
    model: LinearModel,
    output_col: str = "p_green",
    features: str = "embedding",
) -> DataFrame:
    """Add the probability of label 1. It is null unless the feature vector has one finite value per model weight."""
    has_valid_features = is_valid_vector(col(features), len(model.weights))
    return df.withColumn(
        output_col, when(has_valid_features, sigmoid(log_odds(model, features)))
    )


def predict_label(
    df: DataFrame,
    model: LinearModel,
    output_col: str = "predicted",
    features: str = "embedding",
) -> DataFrame:
    """Add the predicted label: 1 where the probability is strictly greater than 0.5."""
    return (
        predict_probability(df, model, "_p", features)
        .withColumn(output_col, predicted_label("_p"))
        .drop("_p")
    )


def with_prediction_columns(df: DataFrame) -> DataFrame:
    """Add the label ``predicted`` and the uncertainty score ``u``, both derived from ``p_green``."""
    return df.withColumns({"predicted": predicted_label(), "u": uncertainty_score()})


def score_vectors(
    df: DataFrame, model: LinearModel, features: str = "embedding"
) -> DataFrame:
    """Replace the feature vector with ``p_green``, ``predicted`` and ``u``."""
    return with_prediction_columns(
        predict_probability(df, model, features=features).drop(features)
    )


def margins_by_model(
    df: DataFrame, models: Mapping[object, LinearModel], key_col: str
) -> DataFrame:
    """Explode to one row per model, with its key in ``key_col`` and log odds in ``margin``, and drop ``embedding``."""
    margins = [
        struct(lit(key).alias(key_col), log_odds(model).alias("margin"))
        for key, model in models.items()
    ]
    return df.select("*", inline(array(*margins))).drop("embedding")


def model_terms(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return the coefficients as ``term`` and ``weight`` rows. Term 0 is the intercept, followed by the features."""
    return spark.tvf.posexplode(vector_literal([model.intercept, *model.weights])).toDF(
        "term", "weight"
    )
