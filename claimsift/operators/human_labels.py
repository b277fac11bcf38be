"""Parsing, aggregating and applying annotator labels from the review queues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    trim,
    when,
)

from claimsift.functions.metrics import CONFUSION_CELLS, confusion_matrix_aggs, share
from claimsift.functions.scores import is_probability, predicted_label
from claimsift.operators.assessments import get_latest_verdicts
from claimsift.operators.joins import exclude_rows, fetch_rows, union_all
from claimsift.operators.labeling import claim_labels, silver_label
from claimsift.operators.working_set import filter_split, tag_split
from claimsift.schemas import EVAL, FLAG_PREFIX, LABEL, TRAIN

HUMAN_LABEL_COLUMN = "human_label_is_green"


def parse_human_vote(column: str = HUMAN_LABEL_COLUMN) -> Column:
    """Parse a vote as 0 or 1, allowing surrounding spaces and spreadsheet-style "0.0" or "1.0". Anything else is null."""
    text = trim(column)
    return when(text.isin("0", "0.0"), 0).when(text.isin("1", "1.0"), 1)


def merge_labels(
    corpus: DataFrame, reviews: DataFrame, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Return one row per claim with its silver label, ``human_label``, the final label ``is_green`` and ``status``.

    ``reviews`` has ``doc_id`` and the raw annotator label. A human label requires unanimous votes on the claim and
    overrides the silver label. ``status`` is ``unreviewed``, ``disputed``, ``confirmed`` or ``corrected``.
    """
    votes = reviews.select(
        col("doc_id").alias("id"), parse_human_vote().alias("vote")
    ).dropna()
    vote_ranges = votes.groupBy("id").agg(
        F.min("vote").alias("lowest"), F.max("vote").alias("highest")
    )
    human_label = when(col("lowest") == col("highest"), col("lowest"))
    status = (
        when(isnull("lowest"), "unreviewed")
        .when(human_label.isNull(), "disputed")
        .when(human_label == col(LABEL), "confirmed")
        .otherwise("corrected")
    )
    label_columns = {
        "human_label": human_label,
        "is_green": coalesce(human_label, LABEL),
        "status": status,
    }
    return (
        claim_labels(corpus, prefix=prefix)
        .join(vote_ranges, "id", "left")
        .withColumns(label_columns)
        .drop("lowest", "highest")
    )


def aggregate_sheet_labels(
    records: DataFrame, corpus: DataFrame, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Aggregate sheet records by ``doc_id`` into ``n_records``, the judge and annotator fields, and ``is_green``.

    ``human_label`` requires unanimous votes on the claim, and ``human_notes`` lists its distinct notes in code point
    order. ``is_green`` is the human label, falling back to the silver label, or to null if the claim is not in the
    corpus. The judge's suggestion never affects it. If sheets have different suggestions, one with a label is preferred.
    """
    vote = parse_human_vote()
    claims = records.groupBy("doc_id").agg(
        count("*").alias("n_records"),
        F.max(struct("llm_green_suggested", "llm_rationale")).alias("suggestion"),
        when(F.min(vote) == F.max(vote), F.min(vote)).alias("human_label"),
        sort_array(collect_set(nullif("human_notes", lit("")))).alias("human_notes"),
    )
    silver_labels = fetch_rows(
        silver_label(corpus, prefix).select(col("id").alias("doc_id"), LABEL),
        records,
        "doc_id",
    )
    labelled = claims.join(silver_labels, "doc_id", "left").withColumn(
        "is_green", coalesce("human_label", LABEL)
    )
    return labelled.select(
        "doc_id", "n_records", "suggestion.*", "human_label", "human_notes", "is_green"
    )


def apply_human_labels(working_set: DataFrame, labels: DataFrame) -> DataFrame:
    """Upsert human-labelled claims into the working set's training split, returning ``id``, label and ``split``.

    Each such claim gets one training row, even if it was not in the working set, and is removed from the pool. Eval
    rows are unchanged and their claims get no new training row, so metrics are comparable before and after a review.
    ``labels`` comes from ``merge_labels`` or ``aggregate_sheet_labels``.
    """
    examples = working_set.select("id", LABEL, "split")
    human_labelled = labels.withColumnRenamed("doc_id", "id").where(
        isnotnull("human_label")
    )
    reviewed = human_labelled.select("id", col("human_label").alias(LABEL))
    held_out = filter_split(examples, EVAL)
    reviewed_train = reviewed.join(held_out.select("id").distinct(), "id", "left_anti")
    unreviewed = exclude_rows(examples.where(col("split") != EVAL), reviewed, "id")
    return union_all(unreviewed, held_out, tag_split(reviewed_train, TRAIN))


def overrides_by_source(
    queue: DataFrame, replies: DataFrame, corpus: DataFrame, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Compute confusion matrix counts for the classifier, judge and silver label against the queue's human votes.

    ``n_no_opinion`` counts the votes for which a source has no 0 or 1 label, and ``override_share`` is the fraction of
    its labels that the annotator overrode.
    """
    # Pre-aggregate so that a claim has at most six rows in the joins, however often it was queued.
    vote_counts = (
        queue.select(
            "doc_id",
            parse_human_vote().alias("vote"),
            when(is_probability(), predicted_label()).alias("guess"),
        )
        .where(isnotnull("vote"))
        .groupBy("doc_id", "vote", "guess")
        .count()
    )
    judge_label = col("llm_green_suggested")
    source_labels = {
        "classifier": col("guess"),
        "judge": when(judge_label.isin(0, 1), judge_label),
        "silver": col(LABEL),
    }
    label_map = create_map(
        *(expr for name, label in source_labels.items() for expr in (lit(name), label))
    )
    comparisons = (
        vote_counts.join(
            get_latest_verdicts(replies, "llm_green_suggested"), "doc_id", "left"
        )
        .join(
            claim_labels(corpus, prefix=prefix).withColumnRenamed("id", "doc_id"),
            "doc_id",
            "left",
        )
        .select("vote", "count", explode(label_map).alias("source", "opinion"))
    )
    all_sources = queue.sparkSession.tvf.explode(lit(list(source_labels))).toDF(
        "source"
    )
    n_unlabelled = coalesce(F.sum(when(isnull("opinion"), col("count"))), lit(0))
    return (
        comparisons.unionByName(all_sources, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            *confusion_matrix_aggs(col("vote"), col("opinion"), col("count")),
            n_unlabelled.alias("n_no_opinion"),
        )
        .withColumn(
            "override_share",
            share(col("fp") + col("fn"), sum(map(col, CONFUSION_CELLS))),
        )
    )
