"""Streaming jobs, run by replaying stored tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.flags import get_flag_columns
from claimsift.runtime.locations import Location
from claimsift.runtime.session import shuffle_partitions
from claimsift.runtime.workspace import create_scratch_folder
from claimsift.schemas import ASSESSMENT_COLUMNS, LABEL
from claimsift.sources.batches import replay_as_stream
from claimsift.sources.model_store import load_latest_model
from claimsift.sources.tables import read_table, table_path
from claimsift.streaming.corpus import (
    count_arrivals,
    label_arrivals,
    sample_arrivals,
    split_arrivals,
)
from claimsift.streaming.judge import follow_judge_health, follow_review_sheet
from claimsift.streaming.runner import StreamTarget
from claimsift.streaming.scores import (
    follow_run_metrics,
    follow_top_uncertain,
    score_arrivals,
)

_INPUT_BYTES_PER_STATE_PARTITION = 2**20


def stream_silver_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label incoming claims and write them to a deduplicated table."""
    return label_arrivals(
        _read_claims_stream(spark, tables, "id", "source_split", "text"),
        _create_target(spark),
    ).finish()


def stream_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running class counts per publication month to show when a balanced sample becomes possible."""
    return count_arrivals(
        _read_claims_stream(spark, tables, "source_split", "published_at"),
        _create_target(spark),
    ).finish()


def stream_balanced_sample(
    spark: SparkSession, tables: str, n_per_class: int = 500
) -> DataFrame:
    """Maintain a fixed-size, class-balanced random sample of incoming claims."""
    return sample_arrivals(
        _read_claims_stream(spark, tables, "id", "text"),
        _create_target(spark),
        n_per_class,
    ).finish()


def stream_split_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Assign incoming claims to train, eval or pool at roughly 70/15/15. Assignments never change."""
    working_df = split_arrivals(
        _read_claims_stream(spark, tables, "id", "text"), _create_target(spark)
    ).finish()
    return working_df.select("id", LABEL, "split")


def stream_score_claims(spark: SparkSession, tables: str) -> DataFrame:
    """Score incoming vectors and immediately flag uncertain claims for review."""
    model = load_latest_model(read_table(spark, tables, "saved_models"))
    corpus = read_table(spark, tables, "patent_claims")
    return score_arrivals(
        _read_table_stream(spark, tables, "claim_vectors"),
        model,
        corpus,
        _create_target(spark),
    ).finish()


def stream_top_uncertain(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the 100 most uncertain pool claims per run as scores arrive."""
    return follow_top_uncertain(
        _read_table_stream(spark, tables, "claim_scores"), _create_target(spark)
    ).finish()


def stream_run_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Track precision, recall and F1 per run as eval scores arrive."""
    corpus = read_table(spark, tables, "patent_claims")
    target = _create_stateful_target(spark, tables, "claim_scores")
    return follow_run_metrics(
        _read_table_stream(spark, tables, "claim_scores"), corpus, target
    ).finish()


def stream_judge_health(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate judge replies by hour and flag hours with no valid reply."""
    target = _create_stateful_target(spark, tables, "judge_replies")
    return follow_judge_health(
        _read_table_stream(spark, tables, "judge_replies"), target
    ).finish()


def stream_review_sheet(spark: SparkSession, tables: str) -> DataFrame:
    """Join the queue and reply streams, using a fallback assessment if no valid reply arrives within an hour."""
    queue = _read_table_stream(spark, tables, "review_queue")
    replies = _read_table_stream(spark, tables, "judge_replies")
    sheet = follow_review_sheet(queue, replies, _create_target(spark)).finish()
    return sheet.select("queue_id", "doc_id", "reply_id", *ASSESSMENT_COLUMNS)


def _read_table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return replay_as_stream(spark, table_path(tables, name))


def _read_claims_stream(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    flags = get_flag_columns(read_table(spark, tables, "patent_claims"))
    return replay_as_stream(
        spark, table_path(tables, "patent_claims"), [*columns, *flags]
    )


def _create_target(spark: SparkSession) -> StreamTarget:
    return StreamTarget(create_scratch_folder(spark, "stream"))


def _create_stateful_target(
    spark: SparkSession, tables: str, name: str
) -> StreamTarget:
    """Create a target with state partitions scaled to the size of table ``name``, as even empty ones add overhead."""
    n_partitions = (
        2
        + Location(spark, table_path(tables, name)).size()
        // _INPUT_BYTES_PER_STATE_PARTITION
    )
    return StreamTarget(
        create_scratch_folder(spark, "stream"),
        partitions=min(n_partitions, shuffle_partitions(spark)),
    )
