"""Training and evaluation of the baseline classifier."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimsift.models.encoders import HashingEncoder
from claimsift.operators import model_selection
from claimsift.operators.classifier import model_terms
from claimsift.operators.embedding import build_vector_examples
from claimsift.plans.active_learning import run_active_learning
from claimsift.plans.encode import run_classify_corpus
from claimsift.plans.triage import run_baseline_evaluation, run_triage
from claimsift.runtime.locations import Location
from claimsift.runtime.workspace import create_scratch_folder
from claimsift.sources.model_store import save_model
from claimsift.sources.run_log import append_metrics_log, read_metrics_log
from claimsift.sources.tables import read_table, table_path

# A fixed timestamp keeps the log deterministic across runs.
EVALUATION_TIME = datetime(2026, 1, 1)
CORPUS_ENCODER = HashingEncoder(width=512)


def train_and_triage(spark: SparkSession, tables: str) -> DataFrame:
    """Stage 2: encode the working set, train and log the baseline, and queue the 100 most uncertain pool claims."""
    working_set_path = table_path(tables, "working_claims")
    return run_triage(
        spark,
        working_set_path,
        _prepare_metrics_log(spark, tables),
        create_scratch_folder(spark, "queue"),
    ).queue


def evaluate_and_log_baseline(
    spark: SparkSession, tables: str, at: datetime = EVALUATION_TIME
) -> DataFrame:
    """Train the baseline on stored vectors, append its eval metrics to the log and return the whole log."""
    log_path = _prepare_metrics_log(spark, tables)
    run_baseline_evaluation(_load_examples(spark, tables), log_path, at=at)
    return read_metrics_log(spark, log_path)


def fit_baseline_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the baseline on stored vectors, save it for later scoring and return its intercept and weights."""
    model = model_selection.fit_baseline(_load_examples(spark, tables))
    save_model(spark, model, create_scratch_folder(spark, "models"))
    return model_terms(spark, model).withColumn(
        "n_train", lit(model.n_train).cast("bigint")
    )


def classify_whole_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Train a green-label classifier on the working set's texts and write a score for every claim in the corpus."""
    working_df = read_table(spark, tables, "working_claims")
    corpus = read_table(spark, tables, "patent_claims")
    return run_classify_corpus(
        working_df, corpus, create_scratch_folder(spark, "scores"), CORPUS_ENCODER
    )


def regularization_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compare five regularization strengths for the baseline on the eval split."""
    return model_selection.sweep_regularization(_load_examples(spark, tables))


def cross_validate_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Compute out-of-fold scores for the training rows to find potentially incorrect silver labels."""
    return model_selection.out_of_fold_scores(_load_examples(spark, tables))


def learning_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the baseline at increasing training set sizes to show whether a larger working set would help."""
    return model_selection.compute_learning_curve(_load_examples(spark, tables))


def per_flag_classifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Score pool claims for each green technology category, using one classifier per flag."""
    return model_selection.flag_probabilities(
        _load_examples(spark, tables), read_table(spark, tables, "patent_claims")
    )


def uncertainty_rounds(spark: SparkSession, tables: str) -> DataFrame:
    """Run three active learning rounds, each moving the 100 most uncertain pool claims into the training set."""
    return run_active_learning(
        _load_examples(spark, tables), create_scratch_folder(spark, "picks")
    )


def _load_examples(spark: SparkSession, tables: str) -> DataFrame:
    return build_vector_examples(
        read_table(spark, tables, "working_claims"),
        read_table(spark, tables, "claim_vectors"),
    )


def _prepare_metrics_log(spark: SparkSession, tables: str) -> Location:
    path = create_scratch_folder(spark, "log")
    append_metrics_log(
        read_table(spark, tables, "evaluation_log"), path, entry="history"
    )
    return path
