"""Parse raw judge replies and resolve them to one assessment per claim.

``replies_df`` has the columns ``reply_id``, ``doc_id``, ``replied_at``, ``raw_response`` and ``error``. Chronological
order is defined by ``replied_at`` and then ``reply_id``. Any reply may be delivered more than once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from claimsift.functions.columns import with_optimizer_barrier
from claimsift.functions.replies import (
    CONFIDENCE_LEVELS,
    variant_to_int,
    variant_to_string,
    parse_reply,
)
from claimsift.operators.copies import first_per_key, last_per_key, one_per_key
from claimsift.operators.joins import attach_results
from claimsift.operators.ordering import running_minima, top_k
from claimsift.runtime.workspace import checkpoint
from claimsift.schemas import ASSESSMENT_COLUMNS, Key, key_columns

VALID = "valid"
CALL_FAILED = "call_failed"
TIME_ORDER = ("replied_at", "reply_id")
MAX_ATTEMPTS = 3
REPLY_DEADLINE = timedelta(hours=1)

# Fallback rationale text for sheet rows without a usable rationale from the judge.
FALLBACK_PREFIX = "Error generating response: "
INVALID_REPLY = "invalid reply"
REPLY_DEADLINE_EXCEEDED = "no valid reply in time"
NOT_JUDGED_YET = "not judged yet, as the endpoint was down"


def is_valid() -> Column:
    """Return a null-safe predicate for a valid ``status``. It is false for rows without a reply."""
    return col("status").eqNullSafe(VALID)


def parse_assessments(
    df: DataFrame, response_col: str = "raw_response", error_col: str = "error"
) -> DataFrame:
    """Add ``status`` and the three assessment columns, which are null unless the reply is valid.

    ``status`` is the first match among ``call_failed``, ``not_object``, ``bad_label``, ``bad_confidence``,
    ``bad_rationale`` and ``valid``. The label may be any 32-bit integer, including as a digit string or boolean.
    """
    parsed_df = df.withColumn(
        "_reply", with_optimizer_barrier(parse_reply(col(response_col)))
    )
    label_col, confidence_col, rationale_col = ASSESSMENT_COLUMNS
    reply = col("_reply")
    extracted_df = parsed_df.withColumns(
        {
            label_col: variant_to_int(reply[label_col]),
            confidence_col: variant_to_string(reply[confidence_col]),
            rationale_col: variant_to_string(reply[rationale_col]),
        }
    )
    status = (
        when(col(error_col).isNotNull(), CALL_FAILED)
        .when(reply.isNull(), "not_object")
        .when(col(label_col).isNull(), "bad_label")
        .when(
            col(confidence_col).isNull()
            | ~col(confidence_col).isin(*CONFIDENCE_LEVELS),
            "bad_confidence",
        )
        .when(col(rationale_col).isNull(), "bad_rationale")
        .otherwise(VALID)
    )
    fields = [when(is_valid(), col(name)).alias(name) for name in ASSESSMENT_COLUMNS]
    return extracted_df.withColumn("status", status).select(
        *df.columns, "status", *fields
    )


def fallback_on_error(df: DataFrame, error_col: Column | str = "error") -> DataFrame:
    """Give rows without a valid reply low confidence and the error as their rationale. The label stays null."""
    reason = concat(lit(FALLBACK_PREFIX), coalesce(error_col, lit(INVALID_REPLY)))
    return df.fillna("low", "llm_confidence").withColumn(
        "llm_rationale", coalesce("llm_rationale", reason)
    )


def get_valid_replies(replies_df: DataFrame) -> DataFrame:
    """Return the valid replies, with the raw text replaced by the parsed assessment."""
    return (
        parse_assessments(replies_df)
        .where(is_valid())
        .drop("status", "raw_response", "error")
    )


def get_earliest_replies(replies_df: DataFrame) -> DataFrame:
    """Parse and return the earliest reply for each claim, whether or not it is valid."""
    return parse_assessments(first_per_key(replies_df, "doc_id", TIME_ORDER)).drop(
        "raw_response"
    )


def get_latest_verdicts(
    replies_df: DataFrame, fields: Key = ASSESSMENT_COLUMNS
) -> DataFrame:
    """Return ``doc_id`` and the given assessment ``fields`` from each claim's latest valid reply."""
    fields = key_columns(fields)
    verdicts_df = get_valid_replies(replies_df).select("doc_id", *TIME_ORDER, *fields)
    return last_per_key(verdicts_df, "doc_id", TIME_ORDER).select("doc_id", *fields)


def strongest_assessments(parsed: DataFrame) -> DataFrame:
    """Return the latest valid reply for each claim, or its latest reply if none is valid.

    The reduction is associative, commutative and idempotent, so batches can be merged repeatedly and in any order.
    """
    return last_per_key(parsed, "doc_id", [is_valid(), *TIME_ORDER])


def resolve_attempts(
    replies_df: DataFrame, key: Key = "doc_id", max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Parse the first ``max_attempts`` replies per key and return the first valid one, or the last if none is valid.

    ``attempts`` is the attempt number of the selected reply.
    """
    key = key_columns(key)
    attempts_df = top_k(
        one_per_key(replies_df, "reply_id"), key, TIME_ORDER, max_attempts, "attempts"
    )
    sort_keys = [
        ~is_valid(),
        when(is_valid(), col("attempts")).otherwise(-col("attempts")),
    ]
    return first_per_key(
        parse_assessments(attempts_df).drop("raw_response"), key, sort_keys
    )


def summarize_call_outcomes(replies_df: DataFrame, key: Key) -> DataFrame:
    """Return each key's latest valid reply (or last call if none), parsed, with ``calls`` and ``n_responses``."""
    outcome = max_by(
        struct("status", *ASSESSMENT_COLUMNS, "error"), struct(is_valid(), *TIME_ORDER)
    )
    counts = [
        count("*").cast("int").alias("calls"),
        count_if(isnull("error")).alias("n_responses"),
    ]
    summary_df = (
        parse_assessments(replies_df)
        .groupBy(*key_columns(key))
        .agg(*counts, outcome.alias("outcome"))
    )
    return summary_df.select("*", "outcome.*").drop("outcome")


def aggregate_recorded_calls(replies_df: DataFrame, n_calls: int) -> DataFrame:
    """Collect ``raw_response`` and ``error`` from each claim's first ``n_calls`` replies into a ``recorded`` array."""
    first_calls_df = top_k(
        one_per_key(replies_df, "reply_id"), ["doc_id"], TIME_ORDER, n_calls, "call_no"
    )
    calls = sort_array(collect_list(struct("call_no", "raw_response", "error")))
    return first_calls_df.groupBy("doc_id").agg(calls.alias("recorded"))


def attach_assessments(
    df: DataFrame,
    assessments_df: DataFrame,
    key: Key = "doc_id",
    extra_cols: Key = (),
    most_rows: int | None = None,
) -> DataFrame:
    """Join each row to its parsed assessment, using the fallback if the assessment is invalid or missing."""
    projected_df = assessments_df.select(
        *key_columns(key), *key_columns(extra_cols), *ASSESSMENT_COLUMNS, "error"
    )
    return fallback_on_error(
        attach_results(df, projected_df, key, most_rows=most_rows)
    ).drop("error")


def join_verdicts_within_deadline(
    queue_df: DataFrame, verdicts_df: DataFrame, deadline: timedelta = REPLY_DEADLINE
) -> DataFrame:
    """As-of join each distinct queue row to the earliest verdict between ``queued_at`` and ``queued_at + deadline``.

    Adds ``replied_at``, ``reply_id`` and the assessment, or the fallback. A range join would pair every queue row of
    a claim with every reply to it. Instead, both inputs are unioned into one timeline per claim, which is scanned in
    reverse while tracking the earliest reply with a running minimum.
    """
    verdict = struct(*TIME_ORDER, *ASSESSMENT_COLUMNS)
    queue_events_df = queue_df.select(
        "doc_id",
        unix_micros("queued_at").alias("at"),
        xxhash64(*queue_df.columns).alias("tie_break"),
        struct(*queue_df.columns).alias("queued"),
    )
    reply_events_df = one_per_key(verdicts_df, "reply_id").select(
        "doc_id",
        unix_micros("replied_at").alias("at"),
        col("reply_id").alias("tie_break"),
        verdict.alias("answer"),
    )
    is_queue_row = col("queued").isNotNull()
    timeline_df = checkpoint(
        queue_events_df.unionByName(reply_events_df, allowMissingColumns=True)
    )
    reverse_order = [-col("at"), is_queue_row, "tie_break"]
    next_reply_df = running_minima(
        timeline_df, ["doc_id"], reverse_order, {"next": col("answer")}
    )
    is_within_deadline = unix_micros("next.replied_at") - col(
        "at"
    ) <= deadline // timedelta(microseconds=1)
    matched_df = next_reply_df.where(is_queue_row).withColumn(
        "next", when(is_within_deadline, col("next"))
    )
    return fallback_on_error(
        matched_df.select("queued.*", "next.*"), lit(REPLY_DEADLINE_EXCEEDED)
    )
