"""Queries for selecting claims for review, and for exporting and importing CSV queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from claimsift.operators import review
from claimsift.operators.copies import one_per_key
from claimsift.operators.scores import get_latest_scores, get_valid_scores
from claimsift.operators.working_set import filter_split
from claimsift.plans.scoring_runs import export_run_queues
from claimsift.runtime.workspace import create_scratch_folder
from claimsift.schemas import POOL, QUEUE_COLUMNS
from claimsift.sources.queue_files import import_queue_files, read_queue_records
from claimsift.sources.review_csv import read_review_csv, write_review_csv
from claimsift.sources.tables import read_table


def rank_pool_by_uncertainty(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each run's entire pool by descending uncertainty, so the top N can be selected for any review budget."""
    pool = review.with_uncertainty(_read_pool_scores(spark, tables)).select(
        "run_id", "id", "u"
    )
    return review.rank_by_uncertainty(pool, per="run_id")


def export_review_queues(spark: SparkSession, tables: str) -> DataFrame:
    """Write each run's 100 most uncertain pool claims as a CSV queue with blank cells for the annotator."""
    scores = read_table(spark, tables, "claim_scores")
    corpus = read_table(spark, tables, "patent_claims")
    return export_run_queues(scores, corpus, create_scratch_folder(spark, "queues"))


def next_review_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 100 most uncertain claims by latest score, excluding previously queued claims."""
    queued_ids = read_table(spark, tables, "review_queue").select("doc_id").distinct()
    latest_scores = review.with_uncertainty(
        get_latest_scores(_read_pool_scores(spark, tables))
    ).withColumnRenamed("id", "doc_id")
    batch = review.top_uncertain(
        latest_scores.join(queued_ids, "doc_id", "left_anti"), "doc_id"
    )
    return batch.select("review_rank", "doc_id", "run_id", "p_green", "u")


def top_uncertain_per_applicant(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 100 most uncertain claims per applicant, by latest score."""
    applicants = (
        read_table(spark, tables, "patent_claims").select("id", "applicant_id").dropna()
    )
    latest_scores = review.with_uncertainty(
        get_latest_scores(_read_pool_scores(spark, tables))
    ).join(one_per_key(applicants, "id"), "id")
    queues = review.top_uncertain(latest_scores, per="applicant_id")
    return queues.select(
        "applicant_id", "review_rank", col("id").alias("doc_id"), "p_green", "u"
    )


def uncertainty_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute five uncertainty percentiles per run, for choosing a threshold that fits a review budget."""
    return review.uncertainty_percentiles(
        _compute_pool_uncertainty(spark, tables), per="run_id"
    )


def approximate_review_share(spark: SparkSession, tables: str) -> DataFrame:
    """Flag approximately the top 5% of each run's pool by uncertainty."""
    return review.flag_for_review(
        _compute_pool_uncertainty(spark, tables), per="run_id"
    )


def review_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write each queue as a spreadsheet-compatible CSV file, and read them all back intact."""
    path = create_scratch_folder(spark, "queues")
    write_review_csv(
        read_table(spark, tables, "review_queue").select("queue_id", *QUEUE_COLUMNS),
        path,
        per="queue_id",
    )
    return read_review_csv(spark, path, per="queue_id")


def read_queue_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid records from raw queue CSV files, and quarantine malformed ones."""
    valid_records, _ = import_queue_files(
        read_table(spark, tables, "queue_files"),
        create_scratch_folder(spark, "queue-records"),
    )
    return valid_records


def broken_queue_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return malformed records from raw queue CSV files with their position and defect, so they can be fixed."""
    records = read_queue_records(read_table(spark, tables, "queue_files"))
    return records.where(isnotnull("defect")).select(
        "file_id", "record_no", "defect", "raw_record"
    )


def _read_pool_scores(spark: SparkSession, tables: str) -> DataFrame:
    return filter_split(read_table(spark, tables, "claim_scores"), POOL).drop("split")


def _compute_pool_uncertainty(spark: SparkSession, tables: str) -> DataFrame:
    return review.with_uncertainty(
        get_valid_scores(_read_pool_scores(spark, tables))
    ).select("run_id", "id", "u")
