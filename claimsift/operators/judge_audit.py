"""LLM judge audits: failure rates, citation checks, and agreement with silver labels and the classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
)

from claimsift.functions.citations import normalize_text, extract_quoted_phrases
from claimsift.functions.metrics import confusion_matrix_aggs, quality_metrics, share
from claimsift.functions.scores import is_probability, predicted_label
from claimsift.operators.assessments import (
    CALL_FAILED,
    VALID,
    get_earliest_replies,
    get_latest_verdicts,
    get_valid_replies,
)
from claimsift.operators.copies import one_per_key
from claimsift.operators.joins import attach_results, fetch_rows
from claimsift.operators.labeling import claim_labels
from claimsift.operators.scores import get_latest_scores
from claimsift.runtime.workspace import stored
from claimsift.schemas import FLAG_PREFIX, LABEL, Key, key_columns

_VERDICT_COLUMNS = ("llm_green_suggested", "llm_confidence")


def outcome_counts() -> list[Column]:
    """Return aggregates over ``status`` that count valid replies, failed calls and replies that violate the schema."""
    status = col("status")
    return [
        count_if(status == VALID).alias("n_valid"),
        count_if(status == CALL_FAILED).alias("n_call_failed"),
        count_if(~status.isin(VALID, CALL_FAILED)).alias("n_invalid"),
    ]


def failures_by_queue(queue: DataFrame, replies: DataFrame) -> DataFrame:
    """Count each queue's rows by the outcome of their earliest reply, and compute the fallback rate."""
    outcomes = get_earliest_replies(replies).select("doc_id", "status")
    return (
        attach_results(queue.select("queue_id", "doc_id"), outcomes, "doc_id")
        .groupBy("queue_id")
        .agg(
            count("*").alias("n_rows"),
            *outcome_counts(),
            count_if(isnull("status")).alias("n_unanswered"),
        )
        .withColumn(
            "fallback_share", share(col("n_rows") - col("n_valid"), col("n_rows"))
        )
    )


def attribute_call_counts(
    df: DataFrame, calls: DataFrame, key: Key, out: str
) -> DataFrame:
    """Add the number of ``calls`` per ``key``. To avoid double counting, one row per key gets the count and the rest 0."""
    key = key_columns(key)
    numbered = stored(df.withColumn("_row_no", monotonically_increasing_id()))
    first_rows = numbered.groupBy(*key).agg(F.min("_row_no").alias("_row_no"))
    call_counts = first_rows.join(
        calls.groupBy(*key).agg(count("*").cast("int").alias(out)), key
    ).drop(*key)
    return numbered.join(call_counts, "_row_no", "left").drop("_row_no").fillna(0, out)


def check_citations(replies: DataFrame, corpus: DataFrame) -> DataFrame:
    """For each valid reply about a corpus claim, count the rationale's quoted phrases and those found in the claim."""
    claims = fetch_rows(
        corpus.select(col("id").alias("doc_id"), "text"), replies, "doc_id"
    )
    claims = claims.withColumn("text", normalize_text(coalesce("text", lit(""))))
    matched_quotes = F.filter("quotes", lambda quote: contains("text", quote))
    return (
        get_valid_replies(
            attach_results(one_per_key(replies, "reply_id"), claims, "doc_id", "inner")
        )
        .withColumn(
            "quotes", extract_quoted_phrases(normalize_text(col("llm_rationale")))
        )
        .select(
            "reply_id",
            "doc_id",
            size("quotes").alias("n_quotes"),
            size(matched_quotes).alias("n_found"),
        )
        .withColumn("cites_claim", col("n_found") > 0)
    )


def agreement_by_confidence(
    replies: DataFrame, corpus: DataFrame, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Evaluate the judge's latest verdicts against the silver labels, grouped by reported confidence.

    Suggestions other than 0 and 1 are counted separately in ``n_other``.
    """
    judge_label = col("llm_green_suggested")
    return (
        get_latest_verdicts(replies, _VERDICT_COLUMNS)
        .join(claim_labels(corpus, prefix=prefix), col("doc_id") == col("id"))
        .groupBy("llm_confidence")
        .agg(
            *confusion_matrix_aggs(col(LABEL), judge_label),
            count_if(~judge_label.isin(0, 1)).alias("n_other"),
        )
        .withColumns(quality_metrics())
    )


def conflicts_with_classifier(queue: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the queue rows whose latest valid verdict is the opposite of the classifier's prediction."""
    predictions = queue.where(is_probability()).withColumn(
        "predicted", predicted_label()
    )
    joined = attach_results(
        predictions, get_latest_verdicts(replies), "doc_id", "inner"
    )
    judge_label = col("llm_green_suggested")
    return joined.where(judge_label.isin(0, 1) & (judge_label != col("predicted")))


def join_latest_results(
    corpus: DataFrame, scores: DataFrame, replies: DataFrame, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Return one row per claim with its label and, where available, its latest score and latest valid verdict.

    All three inputs are deduplicated by claim first, which also leaves them partitioned on the join key.
    """
    latest_scores = get_latest_scores(
        scores.select("id", "run_id", "p_green", "scored_at")
    ).drop("scored_at")
    verdicts = get_latest_verdicts(replies, _VERDICT_COLUMNS).withColumnRenamed(
        "doc_id", "id"
    )
    return (
        claim_labels(corpus, prefix=prefix)
        .join(latest_scores, "id", "left")
        .join(verdicts, "id", "left")
    )
