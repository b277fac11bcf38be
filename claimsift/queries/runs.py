"""Queries for evaluating scoring runs against the silver labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import run_quality
from claimsift.operators.evaluation import classification_metrics
from claimsift.operators.scores import coverage_by_run_type, find_prediction_changes
from claimsift.plans.scoring_runs import log_scoring_runs
from claimsift.runtime.workspace import create_scratch_folder
from claimsift.sources.run_log import append_metrics_log, read_metrics_log
from claimsift.sources.tables import read_table


def run_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's confusion counts, precision, recall and F1."""
    runs = read_table(spark, tables, "scoring_runs").select("run_id", "run_type")
    return run_quality.metrics_by_run(runs, _read_labelled_scores(spark, tables))


def append_run_log(spark: SparkSession, tables: str) -> DataFrame:
    """Append each run's timestamp and rounded metrics to the CSV log, and return the full log."""
    path = create_scratch_folder(spark, "log")
    append_metrics_log(
        read_table(spark, tables, "evaluation_log"), path, entry="history"
    )
    log_scoring_runs(
        read_table(spark, tables, "scoring_runs"),
        *_read_scores_and_corpus(spark, tables),
        path,
    )
    return read_metrics_log(spark, path)


def metrics_by_applicant(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's metrics per applicant to show whether one large applicant dominates the result."""
    return classification_metrics(
        _read_labelled_scores(spark, tables, "applicant_id"),
        by=["run_id", "applicant_id"],
    )


def recall_by_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's recall per green flag to show which green technology categories it misses."""
    return run_quality.flag_recall(*_read_scores_and_corpus(spark, tables))


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's metrics at every possible decision threshold, and flag the one with the best F1."""
    return run_quality.metrics_by_threshold(_read_labelled_scores(spark, tables))


def errors_by_uncertainty(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's error rate per uncertainty band to show whether uncertainty predicts misclassification."""
    return run_quality.errors_by_band(_read_labelled_scores(spark, tables))


def f1_confidence_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each run's F1 to distinguish real gains from noise."""
    return run_quality.bootstrap_f1(_read_labelled_scores(spark, tables))


def run_prediction_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return claims whose predicted label changed when a later run rescored them."""
    return find_prediction_changes(read_table(spark, tables, "claim_scores"))


def scoring_coverage_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct claims and applicants scored per run type."""
    scores, corpus = _read_scores_and_corpus(spark, tables)
    return coverage_by_run_type(
        scores, read_table(spark, tables, "scoring_runs"), corpus
    )


def _read_scores_and_corpus(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "claim_scores"), read_table(
        spark, tables, "patent_claims"
    )


def _read_labelled_scores(spark: SparkSession, tables: str, *extra: str) -> DataFrame:
    return run_quality.join_scores_with_labels(
        *_read_scores_and_corpus(spark, tables), *extra
    )
