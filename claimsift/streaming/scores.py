"""Streaming jobs that score incoming vectors and monitor scoring runs in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimsift.functions.metrics import confusion_matrix_aggs, quality_metrics
from claimsift.functions.scores import is_probability, predicted_label
from claimsift.functions.vectors import is_valid_vector
from claimsift.models.linear import LinearModel
from claimsift.operators.classifier import score_vectors
from claimsift.operators.copies import one_per_key
from claimsift.operators.labeling import silver_label
from claimsift.operators.review import review_queue, top_uncertain, with_uncertainty
from claimsift.operators.working_set import filter_split
from claimsift.runtime.workspace import cached
from claimsift.schemas import EVAL, FLAG_PREFIX, LABEL, POOL, QUEUE_SIZE
from claimsift.sources.lookup import KeyLookup
from claimsift.sources.versioned import VersionedTable
from claimsift.streaming.runner import (
    RunningJob,
    StreamTarget,
    deduplicate_stream,
    running_counts,
    start_batches,
    union_with_previous,
)

REVIEW_FROM = 0.9


def score_arrivals(
    vectors: DataFrame,
    model: LinearModel,
    corpus: DataFrame,
    target: StreamTarget,
    review_from: float = REVIEW_FROM,
) -> RunningJob:
    """Append each valid vector's score to ``scores``, and its claim to ``queue`` if ``u >= review_from``.

    The job's result contains every score, with the claim text included for rows that need review.
    """
    scores_table = VersionedTable(vectors.sparkSession, target.path("scores"))
    queue_table = VersionedTable(vectors.sparkSession, target.path("queue"))
    text_lookup = KeyLookup(corpus.select("id", "text"), "id", target.path("lookup"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        uncertain_df = scores_table.append(batch_df, batch_id).where("needs_review")
        queue_table.append(
            review_queue(
                uncertain_df.join(text_lookup.fetch(uncertain_df), "id", "left")
            ),
            batch_id,
        )

    def read_result() -> DataFrame | None:
        committed_ids = queue_table.numbers()
        if not committed_ids:
            return None
        confident_df = (
            scores_table.read(before=committed_ids[-1] + 1)
            .where(~col("needs_review"))
            .withColumnRenamed("id", "doc_id")
        )
        queued_df = queue_table.read(before=committed_ids[-1] + 1).withColumn(
            "needs_review", lit(True)
        )
        return confident_df.unionByName(
            queued_df.select(*confident_df.columns, "text"), allowMissingColumns=True
        )

    scored_df = score_vectors(
        vectors.where(is_valid_vector(col("embedding"), len(model.weights))), model
    )
    flagged_df = scored_df.select(
        "id", "p_green", "u", (col("u") >= review_from).alias("needs_review")
    )
    return RunningJob(start_batches(flagged_df, target, write_batch), read_result)


def follow_top_uncertain(
    scores: DataFrame, target: StreamTarget, k: int = QUEUE_SIZE
) -> RunningJob:
    """Maintain the ``queues`` table of each run's ``k`` most uncertain pool claims.

    The queues are the only state. A duplicate score is either already in its queue and gets deduplicated, or
    previously ranked outside the top ``k`` and does so again.
    """
    table = VersionedTable(scores.sparkSession, target.path("queues"))

    def update_queues(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = one_per_key(
            union_with_previous(table, batch_df, batch_id), ["run_id", "doc_id"]
        )
        queues_df = top_uncertain(candidates_df, "doc_id", k, per="run_id")
        table.replace(
            queues_df.select("run_id", "review_rank", "doc_id", "p_green", "u"),
            batch_id,
        )

    pool_df = (
        filter_split(scores, POOL)
        .where(is_probability())
        .select("run_id", col("id").alias("doc_id"), "p_green")
    )
    return RunningJob(
        start_batches(with_uncertainty(pool_df), target, update_queues), table.read
    )


def follow_run_metrics(
    scores: DataFrame,
    corpus: DataFrame,
    target: StreamTarget,
    prefix: str = FLAG_PREFIX,
) -> RunningJob:
    """Maintain the ``metrics`` table of each run's confusion matrix, precision, recall and F1 over distinct scores."""
    label_lookup = KeyLookup(
        silver_label(corpus, prefix).select("id", LABEL), "id", target.path("lookup")
    )
    table = VersionedTable(scores.sparkSession, target.path("metrics"))

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_scores_df:
            labelled_df = new_scores_df.join(label_lookup.fetch(new_scores_df), "id")
            counts_df = labelled_df.groupBy("run_id").agg(
                *confusion_matrix_aggs(col(LABEL), predicted_label())
            )
            table.replace(
                running_counts(table, counts_df, ["run_id"], batch_id).withColumns(
                    quality_metrics()
                ),
                batch_id,
            )

    eval_df = (
        filter_split(scores, EVAL)
        .where(is_probability())
        .select("run_id", "id", "p_green")
    )
    query = start_batches(
        deduplicate_stream(eval_df), target, update_metrics, "update", large_state=True
    )
    return RunningJob(query, table.read)
