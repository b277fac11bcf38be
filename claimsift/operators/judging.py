"""Building LLM judge requests and sending them from the executors."""

from __future__ import annotations

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, replace, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsift.functions.replies import REPLY_SCHEMA
from claimsift.models.availability import CircuitState, CircuitBreaker
from claimsift.models.clients import (
    NO_RETRY,
    JudgeCallError,
    JudgeClient,
    JudgeRequest,
    RetryPolicy,
    PerRowClient,
)

SYSTEM_MESSAGE = (
    "Act as a patent analyst and assess the claim that follows. Rely only on the given text; do not bring in or "
    "invent anything else about the patent. Keep strictly to the requested format."
)
TEXT_PLACEHOLDER = "{text}"
USER_TEMPLATE = f"Claim Text:\n{TEXT_PLACEHOLDER}"

_CALL_RESULT_SCHEMA = (
    "replied_at timestamp, raw_response string, error string, in_outage boolean"
)


@dataclass(frozen=True)
class JudgePrompt:
    """Prompt and generation settings for a judge request. The claim text replaces ``{text}`` in ``template``."""

    system: str = SYSTEM_MESSAGE
    template: str = USER_TEMPLATE
    reply_schema: str = REPLY_SCHEMA
    temperature: float = 0.0
    max_tokens: int = 256


DEFAULT_PROMPT = JudgePrompt()


def render_prompts(
    df: DataFrame, system: str = SYSTEM_MESSAGE, template: str = USER_TEMPLATE
) -> DataFrame:
    """Add ``messages``: the system message and a user message with the full ``text``, treating null as an empty string."""
    if TEXT_PLACEHOLDER not in template:
        raise ValueError(f"the template has no {TEXT_PLACEHOLDER} for the claim")
    user_content = replace(
        lit(template), lit(TEXT_PLACEHOLDER), coalesce("text", lit(""))
    )
    return df.withColumn(
        "messages",
        array(
            _build_message("system", lit(system)), _build_message("user", user_content)
        ),
    )


def build_judge_requests(
    df: DataFrame, prompt: JudgePrompt = DEFAULT_PROMPT
) -> DataFrame:
    """Replace ``text`` with the full request as flat columns, for batch inference services."""
    request_columns = {
        "system_message": col("messages")[0]["content"],
        "user_message": col("messages")[1]["content"],
        "reply_schema": lit(prompt.reply_schema),
        "temperature": lit(float(prompt.temperature)),
        "max_tokens": lit(prompt.max_tokens),
    }
    return (
        render_prompts(df, prompt.system, prompt.template)
        .withColumns(request_columns)
        .drop("text", "messages")
    )


def llm_judge(
    df: DataFrame,
    client: JudgeClient | PerRowClient,
    prompt: JudgePrompt = DEFAULT_PROMPT,
    concurrency: int = 1,
    retry: RetryPolicy | None = None,
    breaker: CircuitBreaker | None = None,
) -> DataFrame:
    """Call the client for every row, and return a row per call with ``replied_at``, ``raw_response`` and ``error``.

    These columns replace ``text``. Transient failures are retried according to ``retry``, which defaults to the
    client's own policy, if any. At most ``concurrency`` calls are in flight across the cluster. A failed call only sets
    its own ``error``. The result is lazy and every action repeats the calls, so write it out before reading it.

    With a circuit ``breaker``, a task that detects an endpoint outage marks the calls that revealed it as ``in_outage``
    and stops calling. Its remaining rows are omitted from the result.
    """
    if concurrency < 1:
        raise ValueError(f"the concurrency must be at least 1, not {concurrency}")
    threads_per_task = -(
        -concurrency // df.sparkSession.sparkContext.defaultParallelism
    )
    requests = render_prompts(
        df.repartition(concurrency // threads_per_task), prompt.system, prompt.template
    )
    client_columns = [client.column] if isinstance(client, PerRowClient) else []
    passthrough_schema = df.drop("text", *client_columns).schema
    result_schema = StructType.fromDDL(_CALL_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(result_schema)
    # Retry here rather than inside the client so that every attempt is recorded.
    retry, call_once = retry or getattr(client, "retry", NO_RETRY), getattr(
        client, "call_once", client
    )

    def call_with_retries(circuit: CircuitState, row: dict) -> list[dict[str, object]]:
        if circuit.is_open:
            return []
        request = JudgeRequest(
            row["messages"], prompt.reply_schema, prompt.temperature, prompt.max_tokens
        )
        calls, replied_at_us = [], 0
        for outcome in retry.outcomes(
            client.build(row[client.column]) if client_columns else call_once, request
        ):
            replied_at_us = max(time.time_ns() // 1_000, replied_at_us + 1)
            calls.append(
                _build_call_record(outcome)
                | {
                    "replied_at": replied_at_us,
                    "in_outage": circuit.shows_outage(outcome),
                }
            )
            if circuit.is_open:
                break
        return calls

    def judge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge_row = partial(call_with_retries, CircuitState(client, breaker))
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                calls_by_row = list(
                    pool.map(
                        judge_row,
                        batch.select(["messages", *client_columns]).to_pylist(),
                    )
                )
                results = pa.RecordBatch.from_pylist(
                    [call for calls in calls_by_row for call in calls], arrow_schema
                )
                row_indices = pa.array(
                    [index for index, calls in enumerate(calls_by_row) for _ in calls],
                    pa.int32(),
                )
                columns = [
                    column.take(row_indices)
                    for column in batch.select(passthrough_schema.names).columns
                ] + results.columns
                yield pa.record_batch(
                    columns, passthrough_schema.names + arrow_schema.names
                )

    return requests.drop("text").mapInArrow(
        judge_partition, StructType(passthrough_schema.fields + result_schema.fields)
    )


def _build_call_record(outcome: object) -> dict[str, str | None]:
    if isinstance(outcome, str | None):
        return {"raw_response": outcome and _sanitize_utf8(outcome)}
    if not isinstance(outcome, Exception):
        return {
            "error": f"the client returned {type(outcome).__name__} instead of text"
        }
    fallback_message = (
        "" if isinstance(outcome, JudgeCallError) else type(outcome).__name__
    )
    return {"error": _sanitize_utf8(str(outcome) or fallback_message)}


def _sanitize_utf8(text: str) -> str:
    """Replace characters that UTF-8 cannot encode, which occur when a reply is truncated inside a surrogate pair."""
    return text.encode(errors="replace").decode()


def _build_message(role: str, content: Column) -> Column:
    return struct(lit(role).alias("role"), content.alias("content"))
