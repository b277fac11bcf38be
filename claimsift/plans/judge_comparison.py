"""Compare two judges on the same queues to find disagreements before switching models."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from claimsift.operators.assessments import attach_assessments
from claimsift.plans.judge import ClientAnswers, JudgeSettings
from claimsift.runtime.locations import PathLike
from claimsift.runtime.workspace import interim_tables, observe_aggregates
from claimsift.schemas import require_columns
from claimsift.sources.tables import write_table

log = logging.getLogger(__name__)

AGREE, DISAGREE, INCOMPLETE = OUTCOMES = ("agree", "disagree", "incomplete")


class ComparisonResult(NamedTuple):
    rows: DataFrame
    rows_per_outcome: dict[str, int]


def run_compare_judges(
    queue: DataFrame,
    judge_a: JudgeSettings,
    judge_b: JudgeSettings,
    replies_path: PathLike,
    output: PathLike,
) -> ComparisonResult:
    """Write each queue row to ``output`` with both assessments instead of its text, and count rows per outcome.

    The assessment columns are ``label_a``, ``confidence_a``, ``label_b`` and ``confidence_b``. ``outcome`` is
    ``incomplete`` if either judge fell back, otherwise ``agree`` or ``disagree``. All replies are saved to
    ``replies_path`` under their judge's identity, so the current judge's saved replies are reused and the candidate's
    are available if it is promoted. A judge can also be compared with itself using a different prompt.
    """
    if not (judge_a.identity and judge_b.identity):
        raise ValueError(
            "both judges need a declared identity: a name, or a client that has one"
        )
    if (judge_a.identity, judge_a.prompt) == (judge_b.identity, judge_b.prompt):
        raise ValueError(
            f"both judges are {judge_a.identity!r} with the same prompt, so they would share their replies"
        )
    judges = {"a": judge_a, "b": judge_b}
    claims = require_columns(queue, ["doc_id", "text"], "the review queue").select(
        "doc_id", "text"
    )
    df = queue.withColumns(
        {f"request_{side}": judge.request_hash() for side, judge in judges.items()}
    ).drop("text")
    with interim_tables(queue.sparkSession) as materialize:
        for side, judge in judges.items():
            hash_col = f"request_{side}"
            call_outcomes = (
                ClientAnswers(judge, replies_path)
                .settle(claims)
                .withColumnRenamed("request_hash", hash_col)
            )
            assessed = attach_assessments(
                materialize(df), call_outcomes, ["doc_id", hash_col]
            ).drop(hash_col, "llm_rationale")
            renames = {
                "llm_green_suggested": f"label_{side}",
                "llm_confidence": f"confidence_{side}",
            }
            df = assessed.withColumnsRenamed(renames)
        labels_match = col("label_a") == col("label_b")
        df = df.withColumn(
            "outcome",
            when(labels_match, AGREE)
            .when(~labels_match, DISAGREE)
            .otherwise(INCOMPLETE),
        )
        observed, get_counts = observe_aggregates(
            df, *(count_if(col("outcome") == outcome) for outcome in OUTCOMES)
        )
        comparison = ComparisonResult(
            write_table(observed, output),
            dict(zip(OUTCOMES, get_counts(), strict=True)),
        )
    log.info(
        "Rows per outcome of %r against %r: %s",
        judge_a.identity,
        judge_b.identity,
        comparison.rows_per_outcome,
    )
    return comparison
