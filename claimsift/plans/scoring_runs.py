"""Build log records and review queues for runs whose scores are already stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string

from claimsift.functions.clock import format_utc_timestamp
from claimsift.operators.evaluation import round_metrics
from claimsift.operators.review import (
    review_queue,
    top_uncertain,
    with_uncertainty,
    with_claim_text,
)
from claimsift.operators.run_quality import join_scores_with_labels, metrics_by_run
from claimsift.operators.scores import get_valid_scores
from claimsift.operators.working_set import filter_split
from claimsift.runtime.locations import PathLike
from claimsift.runtime.workspace import checkpoint
from claimsift.schemas import FLAG_PREFIX, POOL, QUEUE_SIZE
from claimsift.sources.review_csv import write_review_csv
from claimsift.sources.run_log import append_metrics_log


def log_scoring_runs(
    runs: DataFrame,
    scores: DataFrame,
    corpus: DataFrame,
    log_path: PathLike,
    flag_prefix: str = FLAG_PREFIX,
) -> None:
    """Append a metrics record for each run not yet in the log, timestamped with the run's UTC start time."""
    metrics = metrics_by_run(
        runs, join_scores_with_labels(scores, corpus, prefix=flag_prefix)
    )
    records = round_metrics(metrics).withColumn(
        "logged_at", format_utc_timestamp("started_at")
    )
    append_metrics_log(records, log_path, entry=format_string("run-%s", "run_id"))


def export_run_queues(
    scores: DataFrame, corpus: DataFrame, output: PathLike, k: int = QUEUE_SIZE
) -> DataFrame:
    """Write each run's ``k`` most uncertain pool claims to CSV and return them with ``run_id`` and ``review_rank``."""
    pool = with_uncertainty(
        get_valid_scores(filter_split(scores, POOL)).select("run_id", "id", "p_green")
    )
    selected = checkpoint(top_uncertain(pool, k=k, per="run_id"))
    queues = checkpoint(
        review_queue(with_claim_text(selected, corpus), keep=["run_id", "review_rank"])
    )
    write_review_csv(queues.drop("review_rank"), output, per="run_id")
    return queues
