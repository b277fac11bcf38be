"""Shared streaming utilities for starting queries, exactly-once counting and reading results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimsift.runtime.locations import PathLike
from claimsift.runtime.session import session_settings, filter_unset_settings
from claimsift.sources.versioned import VersionedTable

# Per-claim or per-reply state outgrows the heap, so store it in RocksDB unless the session is configured otherwise.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamTarget:
    """The checkpoint and output location of a streaming job, and its trigger settings.

    Without an ``interval`` such as ``"1 minute"``, the job processes all available input and then stops.
    ``partitions`` is the number of shuffle and state partitions, and defaults to the session's setting. For a stateful
    job, it is fixed on the first run.
    """

    folder: PathLike
    interval: str | None = None
    partitions: int | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", self.path("progress")
        )


@dataclass(frozen=True)
class RunningJob:
    """A started query. ``current`` returns the result as of the last completed batch, or ``None`` before the first."""

    query: StreamingQuery
    current: Callable[[], DataFrame | None]

    def finish(self) -> DataFrame | None:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.current()


def start_batches(
    stream_df: DataFrame,
    target: StreamTarget,
    handle: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``handle`` with each micro-batch and its id. The last batch is replayed on recovery."""
    settings = (
        filter_unset_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS)
        if large_state
        else {}
    )
    if target.partitions:
        settings["spark.sql.shuffle.partitions"] = str(target.partitions)
    # A streaming query copies the session's settings when it starts.
    with session_settings(stream_df.sparkSession, settings):
        return (
            target.writer(stream_df)
            .outputMode(output_mode)
            .foreachBatch(handle)
            .start()
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires the ``update`` output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if and only if its earliest and latest batch timestamps are equal.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .where("_new")
        .drop("_new")
    )


def union_with_previous(
    table: VersionedTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Union the batch with the rows that ``table`` held before ``batch_id``, even if the batch is being replayed."""
    previous_df = table.read(before=batch_id)
    return (
        batch_df
        if previous_df is None
        else previous_df.select(*batch_df.columns).unionByName(batch_df)
    )


def running_counts(
    table: VersionedTable,
    counts_df: DataFrame,
    group_cols: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Return running totals by adding ``counts_df`` to the counts that ``table`` held before this batch."""
    sum_exprs = [
        F.sum(name).alias(name) for name in counts_df.columns if name not in group_cols
    ]
    return (
        union_with_previous(table, counts_df, batch_id)
        .groupBy(*group_cols)
        .agg(*sum_exprs)
    )
