"""Streaming jobs that label, count, sample and split incoming claims."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from claimsift.operators.copies import one_per_key
from claimsift.operators.labeling import monthly_class_counts, silver_label
from claimsift.operators.sampling import sample_distinct, stable_split
from claimsift.operators.working_set import select_model_inputs
from claimsift.schemas import CLASS_SIZE, FLAG_PREFIX, LABEL, SEED
from claimsift.sources.tables import read_or_empty
from claimsift.sources.versioned import KeyedTable, VersionedTable
from claimsift.streaming.runner import (
    RunningJob,
    StreamTarget,
    start_batches,
    union_with_previous,
)


def label_arrivals(
    claims: DataFrame, target: StreamTarget, prefix: str = FLAG_PREFIX
) -> RunningJob:
    """Maintain the ``claims`` table with one silver-labelled row per claim, even with late or duplicate deliveries."""
    labelled_df = silver_label(claims, prefix).select(
        "id", "source_split", "text", LABEL
    )
    table = KeyedTable(
        claims.sparkSession, target.path("claims"), partial(one_per_key, key="id")
    )
    return RunningJob(
        start_batches(labelled_df, target, lambda batch_df, _: table.merge(batch_df)),
        table.read,
    )


def count_arrivals(
    claims: DataFrame, target: StreamTarget, prefix: str = FLAG_PREFIX
) -> RunningJob:
    """Maintain the ``counts`` table of input row counts per source split, publication month and label."""
    table = VersionedTable(claims.sparkSession, target.path("counts"))
    # Default to two partitions: the state is a few counters per month regardless of corpus size, and each state
    # partition writes a file per batch.
    counts_target = replace(target, partitions=target.partitions or 2)
    query = start_batches(
        monthly_class_counts(claims, prefix), counts_target, table.replace, "complete"
    )
    return RunningJob(query, table.read)


def sample_arrivals(
    claims: DataFrame,
    target: StreamTarget,
    n_per_class: int = CLASS_SIZE,
    seed: int = SEED,
    prefix: str = FLAG_PREFIX,
) -> RunningJob:
    """Maintain the ``sample`` table of ``n_per_class`` distinct claims per label. The sample is the only state."""
    table = VersionedTable(claims.sparkSession, target.path("sample"))

    def resample(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = union_with_previous(table, batch_df, batch_id)
        table.replace(
            sample_distinct(candidates_df, n_per_class=n_per_class, seed=seed), batch_id
        )

    return RunningJob(
        start_batches(
            select_model_inputs(silver_label(claims, prefix)), target, resample
        ),
        table.read,
    )


def split_arrivals(
    claims: DataFrame, target: StreamTarget, seed: int = SEED, prefix: str = FLAG_PREFIX
) -> RunningJob:
    """Append every input row to ``working_set`` with its label and a stable split assignment.

    The triage stage can read the output like any saved working set, even while the stream is appending to it.
    """
    path = target.path("working_set")
    split_df = stable_split(
        select_model_inputs(silver_label(claims, prefix)), seed=seed
    )
    query = target.writer(split_df).format("parquet").partitionBy("split").start(path)
    return RunningJob(
        query, partial(read_or_empty, claims.sparkSession, path, split_df.schema)
    )
