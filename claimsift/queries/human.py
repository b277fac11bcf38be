"""Queries for merging, auditing and retraining on human labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators.human_labels import overrides_by_source
from claimsift.plans.human_review import run_merge_labels, run_retrain
from claimsift.runtime.workspace import create_scratch_folder
from claimsift.sources.run_log import create_log_file
from claimsift.sources.tables import read_table


def merge_human_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return one label per claim, overriding the silver label with votes from all queues and returned files."""
    inputs = _read_tables(spark, tables, "patent_claims", "review_queue", "queue_files")
    return run_merge_labels(*inputs, create_scratch_folder(spark, "labels")).labels


def reviewer_overrides(spark: SparkSession, tables: str) -> DataFrame:
    """Count annotator overrides of the classifier, the judge and the silver label, in each direction."""
    return overrides_by_source(
        *_read_tables(spark, tables, "review_queue", "judge_replies", "patent_claims")
    )


def retrain_with_human_labels(
    spark: SparkSession, tables: str, run_type: str = "after review"
) -> DataFrame:
    """Retrain with human labels, append to the single-file log, export the next queue and return the new scores."""
    folder = create_scratch_folder(spark, "retraining")
    history, working_set, vectors = _read_tables(
        spark, tables, "evaluation_log", "working_claims", "claim_vectors"
    )
    create_log_file(history, folder / "evaluation_log.csv")
    labels = merge_human_labels(spark, tables)
    return run_retrain(
        working_set,
        vectors,
        labels,
        folder / "evaluation_log.csv",
        folder / "queue",
        run_type,
    )


def _read_tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables, name) for name in names]
