"""Stage 2: train the baseline, log its eval metrics and queue the most uncertain pool claims for review."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimsift.models.encoders import DEFAULT_ENCODER, TextEncoder
from claimsift.models.linear import FittedModel
from claimsift.operators.classifier import (
    MAX_ITERATIONS,
    fit_classifier,
    predict_label,
    with_prediction_columns,
)
from claimsift.operators.copies import N_COPIES
from claimsift.operators.embedding import BATCH_SIZE, embed_text, score_text
from claimsift.operators.evaluation import classification_metrics, build_run_record
from claimsift.operators.model_selection import fit_baseline
from claimsift.operators.review import review_queue, top_uncertain_with_text
from claimsift.operators.working_set import filter_split, select_model_inputs
from claimsift.runtime.locations import PathLike
from claimsift.runtime.workspace import checkpoint
from claimsift.schemas import EVAL, METRIC_COLUMNS, POOL, QUEUE_SIZE, TRAIN
from claimsift.sources.review_csv import write_review_csv
from claimsift.sources.run_log import append_metrics_log, check_log_appendable
from claimsift.sources.tables import write_table
from claimsift.sources.working_set import read_working_set

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriageSettings:
    """Settings for the frozen encoder, regularization, iteration limit, queue size and logged run type."""

    encoder: TextEncoder = DEFAULT_ENCODER
    batch_size: int = BATCH_SIZE
    c: float = 1.0
    max_iter: int = MAX_ITERATIONS
    queue_size: int = QUEUE_SIZE
    run_type: str = "baseline"


DEFAULT_TRIAGE_SETTINGS = TriageSettings()


class TriageResult(NamedTuple):
    model: FittedModel
    record: DataFrame
    queue: DataFrame


def train_and_triage(
    working: DataFrame,
    settings: TriageSettings = DEFAULT_TRIAGE_SETTINGS,
    at: datetime | None = None,
    scores_path: PathLike | None = None,
) -> TriageResult:
    """Fit on the train split, evaluate on the eval split and select the queue from the pool, encoding each row once.

    If ``scores_path`` is set, the scores for the entire pool are also written there.
    """
    train = embed_text(
        select_model_inputs(filter_split(working, TRAIN)),
        settings.encoder,
        batch_size=settings.batch_size,
    )
    model = fit_classifier(train, c=settings.c, max_iter=settings.max_iter)

    def score_split(split: str) -> DataFrame:
        inputs = select_model_inputs(filter_split(working, split))
        return with_prediction_columns(
            score_text(inputs, settings.encoder, model, batch_size=settings.batch_size)
        )

    record = build_run_record(
        classification_metrics(score_split(EVAL)), settings.run_type, at
    )
    pool = score_split(POOL)
    if scores_path:
        pool = write_table(pool, scores_path)
    queue = review_queue(
        top_uncertain_with_text(pool, filter_split(working, POOL), settings.queue_size)
    )
    return TriageResult(model, checkpoint(record), checkpoint(queue))


def run_triage(
    spark: SparkSession,
    working_set_path: PathLike,
    log_path: PathLike,
    queue_path: PathLike,
    settings: TriageSettings = DEFAULT_TRIAGE_SETTINGS,
    at: datetime | None = None,
    log_entry: str | None = None,
    scores_path: PathLike | None = None,
) -> TriageResult:
    """Triage a saved working set, append the metrics to the log and write the queue as CSV.

    Runs with the same ``log_entry`` are logged only once.
    """
    check_log_appendable(spark, log_path)
    result = train_and_triage(
        read_working_set(spark, working_set_path), settings, at, scores_path
    )
    log_run_record(result.record, log_path, log_entry)
    write_review_csv(result.queue, queue_path, most_rows=settings.queue_size)
    return result


def run_baseline_evaluation(
    examples: DataFrame,
    log_path: PathLike,
    run_type: str = "baseline",
    at: datetime | None = None,
) -> FittedModel:
    """Fit the baseline on examples with stored vectors, evaluate it on their eval split and log the run."""
    check_log_appendable(examples.sparkSession, log_path)
    model = fit_baseline(examples)
    metrics = classification_metrics(
        predict_label(filter_split(examples, EVAL), model), weight=N_COPIES
    )
    log_run_record(checkpoint(build_run_record(metrics, run_type, at)), log_path)
    return model


def log_run_record(
    record: DataFrame, log_path: PathLike, entry: str | None = None
) -> None:
    """Append a materialized run record to the metrics log, and report its metrics."""
    append_metrics_log(record, log_path, entry)
    log.info(
        "On the eval split, precision is %.4f, recall %.4f and F1 %.4f",
        *record.select(*METRIC_COLUMNS).first(),
    )
