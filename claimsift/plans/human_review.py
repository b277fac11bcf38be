"""Post-review jobs: collect annotator labels and retrain the classifier with them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from claimsift.operators.classifier import score_vectors
from claimsift.operators.copies import N_COPIES, expand_copies
from claimsift.operators.embedding import build_vector_examples
from claimsift.operators.evaluation import classification_metrics, build_run_record
from claimsift.operators.human_labels import (
    HUMAN_LABEL_COLUMN,
    apply_human_labels,
    parse_human_vote,
    merge_labels,
    aggregate_sheet_labels,
)
from claimsift.operators.joins import exclude_rows
from claimsift.operators.model_selection import fit_baseline
from claimsift.operators.review import review_queue, top_uncertain, with_claim_text
from claimsift.operators.working_set import filter_split
from claimsift.plans.triage import log_run_record
from claimsift.runtime.locations import PathLike
from claimsift.runtime.workspace import checkpoint, observe_aggregates, stored
from claimsift.schemas import (
    EVAL,
    FLAG_PREFIX,
    POOL,
    QUEUE_SIZE,
    VECTOR_WIDTH,
    sheet_schema,
)
from claimsift.sources.queue_files import read_edited_sheets, read_queue_records
from claimsift.sources.review_csv import write_review_csv
from claimsift.sources.run_log import check_log_appendable
from claimsift.sources.tables import write_table

log = logging.getLogger(__name__)


class MergedLabels(NamedTuple):
    labels: DataFrame
    quarantine: DataFrame


def run_merge_labels(
    corpus: DataFrame,
    queue: DataFrame,
    files: DataFrame,
    output: PathLike,
    flag_prefix: str = FLAG_PREFIX,
) -> MergedLabels:
    """Merge votes from queue rows and returned CSV files into the ``labels`` table under ``output``.

    Invalid records go to ``quarantine`` with their ``queue_id``, or their ``file_id`` and ``record_no``. ``defect`` is
    a malformed record's error, ``not_a_vote`` or ``unknown_id``. Blank labels are treated as not yet reviewed.
    """
    file_records = read_queue_records(files).select(
        "file_id", "record_no", "doc_id", HUMAN_LABEL_COLUMN, "defect", "raw_record"
    )
    all_records = queue.select("queue_id", "doc_id", HUMAN_LABEL_COLUMN).unionByName(
        file_records, allowMissingColumns=True
    )
    defect = coalesce("defect", when(parse_human_vote().isNull(), "not_a_vote"))
    checked = stored(
        all_records.where(
            isnotnull("defect") | (trim(HUMAN_LABEL_COLUMN) != "")
        ).withColumn("defect", defect)
    )

    votes = checked.where(isnull("defect"))
    labels = write_table(merge_labels(corpus, votes, flag_prefix), f"{output}/labels")
    reviewed_ids = labels.where(col("status") != "unreviewed").select(
        col("id").alias("doc_id")
    )
    unmatched_votes = exclude_rows(votes, reviewed_ids, "doc_id").withColumn(
        "defect", lit("unknown_id")
    )
    invalid = checked.where(isnotnull("defect")).unionByName(unmatched_votes)
    return MergedLabels(labels, write_table(invalid, f"{output}/quarantine"))


def run_collect_sheets(
    corpus: DataFrame,
    sheet_paths: Sequence[PathLike],
    output: PathLike,
    flag_prefix: str = FLAG_PREFIX,
) -> MergedLabels:
    """Load edited sheets from files, directories or glob patterns into the ``labels`` table, keyed by ``doc_id``.

    Malformed records go to ``quarantine`` with their ``file``, ``record_no`` and ``defect``. Non-blank labels that are
    not valid votes are also quarantined, as ``not_a_vote``; the other fields of those records are still used.
    """
    records = read_edited_sheets(
        corpus.sparkSession, sheet_paths, sheet_schema(corpus.schema["id"].dataType)
    )
    defect = coalesce(
        "defect",
        when(
            (trim(HUMAN_LABEL_COLUMN) != "") & parse_human_vote().isNull(), "not_a_vote"
        ),
    )
    observed, get_counts = observe_aggregates(
        records.drop("text").withColumn("defect", defect), count("defect"), count("*")
    )
    checked = stored(observed)
    labels = write_table(
        aggregate_sheet_labels(checked.where(isnotnull("doc_id")), corpus, flag_prefix),
        f"{output}/labels",
    )
    invalid = checked.where(isnotnull("defect"))
    quarantine = invalid.select(
        "file", "record_no", "doc_id", HUMAN_LABEL_COLUMN, "defect", "raw_record"
    )
    merged = MergedLabels(labels, write_table(quarantine, f"{output}/quarantine"))
    n_invalid, n_records = get_counts()
    level = logging.WARNING if n_invalid else logging.INFO
    log.log(
        level,
        "Read %d sheet records, of which %d are in %s/quarantine",
        n_records,
        n_invalid,
        output,
    )
    return merged


def run_retrain(
    working: DataFrame,
    vectors: DataFrame,
    labels: DataFrame,
    log_path: PathLike,
    queue_path: PathLike,
    run_type: str = "after review",
    queue_size: int = QUEUE_SIZE,
    width: int = VECTOR_WIDTH,
    at: datetime | None = None,
) -> DataFrame:
    """Retrain on stored vectors with the merged ``labels``, log the eval metrics and write the next review queue.

    Returns ``id``, ``split``, ``p_green`` and ``u`` for every eval row and every unreviewed pool row.
    """
    check_log_appendable(working.sparkSession, log_path)
    examples = stored(
        build_vector_examples(apply_human_labels(working, labels), vectors, width)
    )
    scored = stored(
        score_vectors(
            examples.where(col("split").isin(EVAL, POOL)), fit_baseline(examples)
        )
    )
    metrics = classification_metrics(filter_split(scored, EVAL), weight=N_COPIES)
    log_run_record(checkpoint(build_run_record(metrics, run_type, at)), log_path)

    row_scores = expand_copies(scored).select("id", "split", "p_green", "u")
    selected = checkpoint(top_uncertain(filter_split(row_scores, POOL), k=queue_size))
    queue = review_queue(with_claim_text(selected, filter_split(working, POOL)))
    write_review_csv(queue, queue_path, most_rows=queue_size)
    return row_scores
