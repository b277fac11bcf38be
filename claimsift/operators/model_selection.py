"""Experiments that fit or compare multiple classifiers.

``examples`` is the output of ``build_vector_examples``. Each experiment prepares it once, fits its models together and
evaluates them all in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from claimsift.functions.columns import quoted
from claimsift.functions.flags import get_flag_columns, flag_is_set
from claimsift.functions.metrics import (
    CONFUSION_CELLS,
    confusion_matrix_aggs,
    log_loss,
    quality_metrics,
)
from claimsift.functions.scores import uncertainty_score
from claimsift.functions.vectors import sigmoid
from claimsift.models.linear import FittedModel, LinearModel
from claimsift.operators.classifier import (
    FitVariant,
    fit_classifier,
    fit_variants,
    log_odds,
    margins_by_model,
)
from claimsift.operators.copies import COPY_NO, N_COPIES, expand_copies, one_per_key
from claimsift.operators.evaluation import fill_missing_metrics
from claimsift.operators.joins import union_all
from claimsift.operators.lottery import Quota, lottery
from claimsift.operators.working_set import filter_split
from claimsift.runtime.workspace import cached
from claimsift.schemas import (
    EVAL,
    FLAG_PREFIX,
    LABEL,
    METRIC_COLUMNS,
    POOL,
    SEED,
    TRAIN,
)

C_VALUES = (0.01, 0.1, 1.0, 10.0, 100.0)
TRAIN_PERCENTS = (10, 25, 50, 100)
MODELS_PER_PASS = 32


def fit_baseline(examples: DataFrame) -> FittedModel:
    """Fit the baseline on the train split."""
    return fit_classifier(filter_split(examples, TRAIN), weight=N_COPIES)


def evaluate_models(
    examples: DataFrame, models: Mapping[object, LinearModel], name: str
) -> DataFrame:
    """Return each model's ``n_eval``, ``log_loss``, confusion counts and eval metrics, keyed by column ``name``."""
    margin = col("margin")
    label = col(LABEL)
    weight = col(N_COPIES)
    metrics_df = (
        margins_by_model(filter_split(examples, EVAL), models, name)
        .groupBy(name)
        .agg(
            (F.sum(weight * log_loss(margin, label)) / F.sum(weight)).alias("log_loss"),
            *confusion_matrix_aggs(label, (margin > 0).cast("int"), weight),
        )
        .withColumns(quality_metrics())
    )
    model_keys = examples.sparkSession.tvf.explode(lit(list(models))).toDF(name)
    return fill_missing_metrics(model_keys, metrics_df, name).withColumn(
        "n_eval", sum(map(col, CONFUSION_CELLS))
    )


def rank_models(
    examples: DataFrame, models: Iterable[tuple[int, LinearModel]]
) -> DataFrame:
    """Evaluate saved models on the eval split and rank them by F1, breaking ties in favor of the newer model."""
    results = [
        evaluate_models(examples, dict(batch), "model_id")
        for batch in batched(models, MODELS_PER_PASS)
    ]
    if not results:
        raise ValueError("there is no saved model")
    rank_window = Window.orderBy(desc("f1_score"), desc("model_id"))
    metrics_df = union_all(*results).select(
        col("model_id").cast("bigint"), *CONFUSION_CELLS, *METRIC_COLUMNS
    )
    return metrics_df.withColumn("model_rank", row_number().over(rank_window))


def sweep_regularization(
    examples: DataFrame, c_values: Sequence[float] = C_VALUES
) -> DataFrame:
    """Fit one model per ``c_value`` (larger means weaker regularization) and evaluate each on the eval split."""
    models = fit_variants(
        filter_split(examples, TRAIN),
        {float(c): FitVariant(c=c) for c in c_values},
        weight=N_COPIES,
    )
    return evaluate_models(examples, models, "c_value").select(
        "c_value", "n_eval", "log_loss", *METRIC_COLUMNS
    )


def out_of_fold_scores(examples: DataFrame, folds: int = 5) -> DataFrame:
    """Score every training row with the model fitted on the other folds. Duplicates of a claim share a fold."""
    fold = col("fold")
    train = filter_split(examples, TRAIN).withColumn(
        "fold", pmod("id", lit(folds)).cast("int")
    )
    models = fit_variants(
        train,
        {holdout: FitVariant(rows=fold != holdout) for holdout in range(folds)},
        weight=N_COPIES,
    )
    p_green = sigmoid(
        coalesce(
            *(
                when(fold == holdout, log_odds(model))
                for holdout, model in models.items()
            )
        )
    )
    scored = train.select("id", "fold", LABEL, p_green.alias("p_green"), N_COPIES)
    return expand_copies(scored).drop(COPY_NO).withColumn("u", uncertainty_score())


def compute_learning_curve(
    examples: DataFrame, percents: Sequence[int] = TRAIN_PERCENTS, seed: int = SEED
) -> DataFrame:
    """Compute log loss and F1 on the eval split for models fitted on nested random samples of the train split.

    Both metrics are null for a sample that is missing a class.
    """
    with (
        cached(
            expand_copies(filter_split(examples, TRAIN)).withColumnRenamed(
                COPY_NO, "copy"
            )
        ) as train,
        lottery(train, ["id", "copy"], seed, "train size") as sampler,
    ):
        sizes = {percent: -(-percent * sampler.size() // 100) for percent in percents}
        predicates = sampler.winners([Quota(n) for n in sizes.values()])
        variants = {
            percent: FitVariant(rows=predicate)
            for percent, predicate in zip(sizes, predicates, strict=True)
        }
        models = fit_variants(sampler.tickets(), variants, skip_missing_class=True)

    steps = [
        struct(
            lit(percent).alias("train_percent"), lit(n).cast("bigint").alias("n_train")
        )
        for percent, n in sizes.items()
    ]
    n_eval = filter_split(examples, EVAL).agg(
        coalesce(F.sum(N_COPIES), lit(0)).alias("n_eval")
    )
    curve = n_eval.select(inline(array(*steps)), "n_eval")
    if not models:
        return curve.withColumns(
            dict.fromkeys(["log_loss", "f1_score"], lit(None).cast("double"))
        )
    metrics_df = evaluate_models(examples, models, "train_percent").select(
        "train_percent", "log_loss", "f1_score"
    )
    return curve.join(metrics_df, "train_percent", "left")


def flag_probabilities(
    examples: DataFrame, corpus: DataFrame, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Fit one classifier per flag and predict each pool claim's probability ``p_flag`` of having that flag.

    Flags that are constant across the training rows produce no output rows.
    """
    flags = get_flag_columns(corpus, prefix)
    targets = corpus.select(
        "id", *(flag_is_set(flag).cast("int").alias(flag) for flag in flags)
    )
    train = filter_split(examples, TRAIN).join(one_per_key(targets, "id"), "id")
    variants = {flag: FitVariant(label=quoted(flag)) for flag in flags}
    models = fit_variants(train, variants, weight=N_COPIES, skip_missing_class=True)
    pool = filter_split(examples, POOL).select("id", "embedding")
    if not models:
        return pool.select("id", lit("").alias("flag"), lit(0.0).alias("p_flag")).where(
            lit(False)
        )
    return margins_by_model(pool, models, "flag").select(
        "id", "flag", sigmoid(col("margin")).alias("p_flag")
    )
