"""Streaming jobs that process incoming judge replies."""

from __future__ import annotations

import math
import operator
from datetime import timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    unix_seconds,
)

from claimsift.functions.clock import utc_hour_start
from claimsift.operators.assessments import (
    REPLY_DEADLINE,
    TIME_ORDER,
    join_verdicts_within_deadline,
    parse_assessments,
    get_valid_replies,
)
from claimsift.operators.copies import (
    ROW_DIGEST,
    deduplicate_with_counts,
    expand_copies,
    first_per_key,
    one_per_key,
    with_row_digest,
)
from claimsift.operators.joins import restrict_rows
from claimsift.operators.judge_audit import outcome_counts
from claimsift.operators.review import build_review_sheet
from claimsift.runtime.workspace import cached
from claimsift.schemas import QUEUE_COLUMNS
from claimsift.sources.versioned import KeyedTable, VersionedTable
from claimsift.streaming.runner import (
    RunningJob,
    StreamTarget,
    deduplicate_stream,
    running_counts,
    start_batches,
)

_QUEUE_ROW = ("queue_id", "queued_at", *QUEUE_COLUMNS)
_MAX_GAPS = 32


def follow_judge_health(replies: DataFrame, target: StreamTarget) -> RunningJob:
    """Maintain the ``health`` table of distinct replies per UTC hour and outcome. Flag hours with no valid reply."""
    table = VersionedTable(replies.sparkSession, target.path("health"))

    def update_health(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("hour_start").agg(
            count("*").alias("n_calls"), *outcome_counts()
        )
        totals_df = running_counts(table, counts_df, ["hour_start"], batch_id)
        table.replace(totals_df.withColumn("all_failed", col("n_valid") == 0), batch_id)

    calls_df = parse_assessments(replies).select(
        "reply_id", utc_hour_start("replied_at").alias("hour_start"), "status"
    )
    return RunningJob(
        start_batches(
            deduplicate_stream(calls_df),
            target,
            update_health,
            "update",
            large_state=True,
        ),
        table.read,
    )


def follow_review_sheet(
    queue: DataFrame,
    replies: DataFrame,
    target: StreamTarget,
    deadline: timedelta = REPLY_DEADLINE,
) -> RunningJob:
    """Maintain the ``sheet`` table: each queue row with its earliest valid reply within ``deadline``, or the fallback.

    The result depends only on event time, not arrival order. A stream-stream join cannot guarantee this because its
    watermark drops late data. Instead, valid replies are stored in the ``verdicts`` table, and each micro-batch joins
    its own queue rows to them and reprocesses the stored rows of any claims with new replies.
    """
    spark = queue.sparkSession
    verdicts_table = KeyedTable(
        spark,
        target.path("verdicts"),
        partial(one_per_key, key="reply_id"),
        cluster_by="second",
    )
    sheet_table = KeyedTable(
        spark, target.path("sheet"), _earliest_answers, cluster_by="second"
    )

    def upsert_batch(events_df: DataFrame, batch_id: int) -> None:
        with cached(events_df) as batch_df:
            n_rows, time_filter = build_time_range_filter(batch_df, deadline)

            def filter_to_claims(
                claims_df: DataFrame, stored_df: DataFrame
            ) -> DataFrame:
                return restrict_rows(
                    stored_df.where(time_filter), claims_df, "doc_id", n_rows
                )

            new_verdicts_df = _unpacked(batch_df, "reply")
            new_queue_df = with_row_digest(
                _unpacked(batch_df, "queued").withColumn("delivery", lit(batch_id))
            )
            queue_df = deduplicate_with_counts(new_queue_df, ROW_DIGEST)
            affected_df = sheet_table.read(partial(filter_to_claims, new_verdicts_df))
            if affected_df is not None:
                queue_df = queue_df.unionByName(
                    affected_df.where(col("delivery") < batch_id).select(
                        *queue_df.columns
                    )
                )
            history_df = verdicts_table.read(partial(filter_to_claims, batch_df))
            verdicts_df = (
                new_verdicts_df
                if history_df is None
                else new_verdicts_df.unionByName(history_df)
            )
            sheet_table.merge(
                join_verdicts_within_deadline(
                    queue_df, one_per_key(verdicts_df, "reply_id"), deadline
                )
            )
            # Merge the new verdicts last: the merge may compact them into one file with older verdicts, and reading
            # them back would then scan that history too.
            verdicts_table.merge(new_verdicts_df)

    def read_result() -> DataFrame | None:
        stored_df = sheet_table.read()
        return (
            None
            if stored_df is None
            else build_review_sheet(
                expand_copies(stored_df), keep=["queue_id", "reply_id"]
            )
        )

    queue_events_df = _pack_events(queue.select(*_QUEUE_ROW), "queued", "queued_at")
    stream_df = queue_events_df.unionByName(
        _pack_events(get_valid_replies(replies), "reply", "replied_at"),
        allowMissingColumns=True,
    )
    return RunningJob(start_batches(stream_df, target, upsert_batch), read_result)


def build_time_range_filter(
    batch_df: DataFrame, deadline: timedelta
) -> tuple[int, Column]:
    """Return the batch's row count and a predicate on ``second`` covering all times within ``deadline`` of its rows.

    The predicate excludes the longest gaps between rows, so one late row does not force a scan of the whole range in
    between. Parquet min/max statistics on the numeric column let Spark skip stored files that fall in those gaps.
    """
    bucket_width = max(math.ceil(deadline.total_seconds()), 1)
    periods = sort_array(collect_set(floor(col("second") / bucket_width))).alias(
        "periods"
    )

    def gap_before(period: Column, index: Column) -> Column:
        previous = get("periods", index - 1)
        return struct(
            (period - previous).alias("length"),
            previous.alias("after"),
            period.alias("before"),
        )

    gaps = F.filter(transform("periods", gap_before), lambda gap: gap["length"] > 3)
    longest_gaps = F.slice(sort_array(gaps, asc=False), 1, _MAX_GAPS)
    summary_df = batch_df.agg(count("*").alias("n_rows"), periods)
    min_max_cols = [array_min("periods"), array_max("periods")]
    n_rows, min_period, max_period, gap_rows = summary_df.select(
        "n_rows", *min_max_cols, longest_gaps
    ).first()
    bounds = sorted(
        [
            min_period or 0,
            max_period or 0,
            *(bound for gap in gap_rows for bound in (gap.after, gap.before)),
        ]
    )
    range_filters = [
        col("second").between((low - 1) * bucket_width, (high + 2) * bucket_width)
        for low, high in batched(bounds, 2)
    ]
    return n_rows, reduce(operator.or_, range_filters)


def _pack_events(stream_df: DataFrame, kind: str, timestamp_col: str) -> DataFrame:
    return stream_df.select(
        "doc_id", unix_seconds(timestamp_col).alias("second"), struct("*").alias(kind)
    )


def _unpacked(events_df: DataFrame, kind: str) -> DataFrame:
    return events_df.where(isnotnull(kind)).select(f"{kind}.*", "second")


def _earliest_answers(rows: DataFrame) -> DataFrame:
    """Return the version of each row with the earliest reply.

    New replies can only move a row's match earlier, so this is also its most recent version.
    """
    return first_per_key(rows, ROW_DIGEST, [isnull("reply_id"), *TIME_ORDER])
