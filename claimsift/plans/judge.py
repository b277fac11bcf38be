"""Stage 3: get a validated LLM assessment of every queued claim and write review sheets for annotators."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from claimsift.models.availability import CircuitBreaker, Waiting, is_ready
from claimsift.models.clients import (
    JudgeClient,
    RetryPolicy,
    PerRowClient,
    judge_identity,
)
from claimsift.operators.assessments import (
    FALLBACK_PREFIX,
    INVALID_REPLY,
    NOT_JUDGED_YET,
    TIME_ORDER,
    attach_assessments,
    summarize_call_outcomes,
    get_earliest_replies,
    is_valid,
)
from claimsift.operators.copies import first_per_key, last_per_key, one_per_key
from claimsift.operators.edits import carry_over_edits
from claimsift.operators.judge_audit import attribute_call_counts
from claimsift.operators.judging import DEFAULT_PROMPT, JudgePrompt, llm_judge
from claimsift.operators.review import build_review_sheet
from claimsift.runtime.locations import PathLike
from claimsift.runtime.workspace import observe_aggregates, stored
from claimsift.schemas import QUEUE_COLUMNS, queue_schema, require_columns
from claimsift.sources.batches import iter_batches
from claimsift.sources.queue_files import read_existing_sheets
from claimsift.sources.review_csv import read_review_csv, write_review_csv
from claimsift.sources.tables import read_or_empty

log = logging.getLogger(__name__)

_REQUEST_KEY = ["doc_id", "request_hash"]

# Takes queue rows and returns them with the three assessment columns added.
type AnswerSource = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RecordedReplySource:
    """Answer source that uses the earliest recorded reply for each claim.

    If the replies come from multiple judges, ``judge`` must specify which one to use.
    """

    replies: DataFrame
    judge: str | None = None

    def __call__(self, queue: DataFrame) -> DataFrame:
        return attach_assessments(queue, get_earliest_replies(self._of_one_judge()))

    def _of_one_judge(self) -> DataFrame:
        if self.judge is None and "judge" not in self.replies.columns:
            return self.replies
        replies = require_columns(self.replies, ["judge"], "the table of replies")
        selected = (
            replies if self.judge is None else replies.where(col("judge") == self.judge)
        )
        min_judge, max_judge = selected.agg(F.min("judge"), F.max("judge")).first()
        if min_judge != max_judge:
            raise ValueError(
                f"the replies are from several judges, such as {min_judge!r} and {max_judge!r}; name one"
            )
        if min_judge is None and self.judge is not None:
            raise ValueError(f"no reply is from the judge {self.judge!r}")
        return selected


@dataclass(frozen=True)
class JudgeSettings:
    """Client and request configuration for an LLM judge.

    ``concurrency`` limits in-flight calls across the cluster. A run makes up to ``attempts`` passes over the claims
    that have no valid reply, and ``retry`` handles transient failures within a pass. Replies are saved about every
    ``save_every`` claims, under the judge's ``name`` or, if unset, the client's declared identity.

    If the client has a readiness check, no claim is sent until it passes; ``waiting`` sets the timeout. With a
    ``breaker``, the run stops early if the endpoint goes down.
    """

    client: JudgeClient | PerRowClient
    prompt: JudgePrompt = DEFAULT_PROMPT
    concurrency: int = 1
    attempts: int = 1
    save_every: int = 100_000
    retry: RetryPolicy | None = None
    name: str | None = None
    waiting: Waiting = Waiting()
    breaker: CircuitBreaker | None = None

    @property
    def identity(self) -> str | None:
        return self.name or judge_identity(self.client)

    def request_hash(self) -> Column:
        """Return a hash of the prompt and the row's ``text``."""
        return xxhash64(lit(repr(self.prompt)), "text")


@dataclass(frozen=True)
class ClientAnswers:
    """Answer source that calls a client and saves every call's outcome to ``replies_path`` before it is used.

    Saved replies are reused only for the same judge and request, and never for a judge without a declared identity. A
    later run retries requests whose last call failed, and those with invalid replies but fewer than ``attempts`` of
    them. Queue rows with the same claim and text share calls. ``most_rows`` is an upper bound on the queue size, used
    to skip counting a small queue.
    """

    settings: JudgeSettings
    replies_path: PathLike
    most_rows: int | None = None

    def __call__(self, queue: DataFrame) -> DataFrame:
        outcomes = self.settle(queue.select("doc_id", "text"))
        requests = self._with_request_hash(queue)
        return attach_assessments(
            requests, outcomes, _REQUEST_KEY, most_rows=self.most_rows
        ).drop("request_hash")

    def questions(self, claims: DataFrame) -> DataFrame:
        """Deduplicate by claim and text, adding the ``request_hash`` that replies are saved under."""
        return one_per_key(self._with_request_hash(claims), _REQUEST_KEY)

    def settle(self, claims: DataFrame) -> DataFrame:
        """Send pending requests for ``claims``, and return ``summarize_call_outcomes`` over all of this judge's calls.

        Requests left unanswered by an outage have the error ``NOT_JUDGED_YET``.
        """
        if not self.settings.identity:
            return self._under_a_new_name().settle(claims)
        requests = self.questions(claims)
        attempts_exhausted = isnull("error") & (
            col("n_responses") >= self.settings.attempts
        )
        for _ in range(self.settings.attempts):
            completed = self._outcomes(requests).where(is_valid() | attempts_exhausted)
            if not self._ask(requests.join(completed, _REQUEST_KEY, "left_anti")):
                outcomes = self._outcomes(requests)
                unsent = requests.select(*_REQUEST_KEY).join(
                    outcomes, _REQUEST_KEY, "left_anti"
                )
                pending = unsent.withColumns(
                    {
                        "calls": lit(0),
                        "n_responses": lit(0),
                        "error": lit(NOT_JUDGED_YET),
                    }
                )
                return outcomes.unionByName(pending, allowMissingColumns=True)
        return self._outcomes(requests)

    def resume(self, queue: DataFrame, previous_replies: DataFrame) -> DataFrame:
        """Resume an interrupted run from ``previous_replies``, which are never modified.

        Only claims with no response yet, parseable or not, are sent, each with its longest text. Returns one row per
        claim with its earliest ``raw_response`` and ``asked_now``, which is true if the previous run had no response.
        """
        if not self.settings.identity:
            return self._under_a_new_name().resume(queue, previous_replies)
        claims = get_longest_text_per_claim(queue)
        previous_responses = _get_earliest_responses(previous_replies)
        answered_ids = previous_responses.unionByName(
            _get_earliest_responses(self._saved(claims))
        ).select("doc_id")
        self._ask(claims.join(answered_ids, "doc_id", "left_anti"), min_waves=2)
        return (
            claims.join(previous_responses.toDF("doc_id", "earlier"), "doc_id", "left")
            .join(_get_earliest_responses(self._saved(claims)), "doc_id", "left")
            .select(
                "doc_id",
                coalesce("earlier", "raw_response").alias("raw_response"),
                isnull("earlier").alias("asked_now"),
            )
        )

    def with_refused_calls(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``refused_calls``, the number of calls lost to outages. Each call is counted once."""
        requests = self._with_request_hash(df)
        refused = self._saved(requests.select(*_REQUEST_KEY, "text")).where("in_outage")
        return attribute_call_counts(
            requests.drop("text"), refused, _REQUEST_KEY, "refused_calls"
        ).drop("request_hash")

    def _under_a_new_name(self) -> ClientAnswers:
        name = f"undeclared-{uuid4().hex}"
        log.warning(
            "The judge declares no identity, so no saved reply is reused. New ones are saved under %s",
            name,
        )
        return replace(self, settings=replace(self.settings, name=name))

    def _with_request_hash(self, df: DataFrame) -> DataFrame:
        return df.withColumn("request_hash", self.settings.request_hash())

    def _ask(self, requests: DataFrame, min_waves: int = 1) -> bool:
        """Send requests in batches, saving each batch's replies. Return whether the endpoint stayed available."""
        settings = self.settings
        if not is_ready(settings.client):
            if requests.isEmpty():
                return True
            if not settings.waiting.until_ready(settings.client):
                log.warning(
                    "The endpoint of %r was not ready within %s s",
                    settings.identity,
                    settings.waiting.limit,
                )
                return False
        is_single_batch = (
            min_waves == 1
            and self.most_rows is not None
            and self.most_rows <= settings.save_every
        )
        for batch in (
            [requests]
            if is_single_batch
            else iter_batches(requests, settings.save_every, min_waves)
        ):
            replies, get_refused_count = observe_aggregates(
                self._replies_to(batch), count_if("in_outage")
            )
            replies.write.mode("append").parquet(str(self.replies_path))
            if settings.breaker and get_refused_count() != [0]:
                log.warning(
                    "The endpoint of %r has gone down, so no more calls are made",
                    settings.identity,
                )
                return False
        return True

    def _outcomes(self, requests: DataFrame) -> DataFrame:
        error = when(col("in_outage"), NOT_JUDGED_YET).otherwise(col("error"))
        return summarize_call_outcomes(
            self._saved(requests).withColumn("error", error), _REQUEST_KEY
        )

    def _saved(self, requests: DataFrame) -> DataFrame:
        replies = read_or_empty(
            requests.sparkSession, self.replies_path, self._replies_to(requests).schema
        )
        return replies.where(col("judge") == self.settings.identity)

    def _replies_to(self, requests: DataFrame) -> DataFrame:
        settings = self.settings
        judge = lit(self.settings.identity)
        calls = llm_judge(
            requests,
            settings.client,
            settings.prompt,
            settings.concurrency,
            settings.retry,
            settings.breaker,
        )
        reply_id = xxhash64(judge, *calls.drop("raw_response", "error").columns)
        return calls.select(reply_id.alias("reply_id"), "*", judge.alias("judge"))


class SheetSummary(NamedTuple):
    """The written sheet rows and their fallback counts.

    ``n_fallback`` rows have no assessment. For ``n_failed`` of them no call succeeded, so a retry may help. Of those,
    ``n_left`` are pending because of an outage, and the run is incomplete while any remain.
    """

    rows: DataFrame
    n_rows: int
    n_fallback: int
    n_failed: int
    n_left: int

    def require_finished(self) -> None:
        if self.n_left:
            raise UnfinishedRun(self.n_left)


class UnfinishedRun(RuntimeError):
    """Raised when an outage interrupts a run. Replies and sheets are saved, and a rerun processes the remainder."""

    def __init__(self, n_left: int) -> None:
        super().__init__(
            f"the run is unfinished, as the judge's endpoint was down: {n_left} rows are left"
        )
        self.n_left = n_left


def get_longest_text_per_claim(queue: DataFrame) -> DataFrame:
    """Deduplicate the queue by ``doc_id``, keeping the longest text."""
    return last_per_key(
        queue.select("doc_id", "text"), "doc_id", [length("text"), "text"]
    )


def judge_for_review(queue: DataFrame, answer_source: AnswerSource) -> DataFrame:
    """Build the nine review sheet columns for every queue row, preceded by any extra queue columns."""
    require_columns(queue, QUEUE_COLUMNS, "the review queue")
    return build_review_sheet(
        answer_source(queue),
        keep=[name for name in queue.columns if name not in QUEUE_COLUMNS],
    )


def run_judge(
    spark: SparkSession,
    queue_path: PathLike,
    sheet_path: PathLike,
    answer_source: AnswerSource,
    id_type: DataType | None = None,
    per: str | None = None,
    keep_edits: bool = False,
) -> SheetSummary:
    """Build sheet CSV files from queue CSV files, overwriting existing sheets, and report the fallback counts.

    With ``per="queue_id"``, each queue partition, such as ``queue_id=7``, gets a sheet in a directory of the same name.
    A ``sheet_path`` ending in ``.csv`` names the files themselves; see ``write_review_files``.
    With ``keep_edits``, annotator edits in the existing sheets, as of when all calls have finished, are carried over.
    If an edit cannot be carried over, the job fails with its replies saved and the sheets unchanged.
    """
    # The queue is scanned several times, and Parquet is much cheaper to re-read than many small CSV files.
    queue = stored(read_review_csv(spark, queue_path, queue_schema(id_type), per))
    sheet_rows = judge_for_review(queue, answer_source)
    if (
        keep_edits
        and (existing_sheets := read_existing_sheets(queue, sheet_path, per))
        is not None
    ):
        sheet_rows = carry_over_edits(
            sheet_rows, existing_sheets, [per, "doc_id"] if per else "doc_id"
        )
    return write_sheets(sheet_rows, sheet_path, per)


def write_sheets(
    sheet_rows: DataFrame, sheet_path: PathLike, per: str | None = None
) -> SheetSummary:
    """Write sheet rows as CSV files, overwriting existing ones, and report the fallback counts."""
    is_fallback = isnull("llm_green_suggested")
    is_failed = is_fallback & (col("llm_rationale") != FALLBACK_PREFIX + INVALID_REPLY)
    is_pending = is_fallback & (
        col("llm_rationale") == FALLBACK_PREFIX + NOT_JUDGED_YET
    )
    observed, get_counts = observe_aggregates(
        sheet_rows, count("*"), *map(count_if, (is_fallback, is_failed, is_pending))
    )
    summary = SheetSummary(stored(observed), *get_counts())
    write_review_csv(summary.rows, sheet_path, per=per, most_rows=summary.n_rows)
    level = logging.WARNING if summary.n_fallback else logging.INFO
    log.log(
        level,
        "Wrote to %s %d sheet rows, of which %d fell back, %d after a failed call",
        sheet_path,
        *summary[1:4],
    )
    if summary.n_left:
        log.warning(
            "The run is unfinished: %d rows are left for a later one", summary.n_left
        )
    return summary


def run_judge_by_claim(
    queue: DataFrame,
    claims: DataFrame,
    sheet_path: PathLike,
    answer_source: ClientAnswers,
    per: str | None = None,
) -> DataFrame:
    """Judge each claim once for all its queue rows, write the sheets and log how many claims' last call failed.

    ``claims`` has one row per ``doc_id``, e.g. from ``get_longest_text_per_claim``. Returns the
    ``summarize_call_outcomes`` rows for those claims.
    """
    outcomes = answer_source.settle(claims).join(
        answer_source.questions(claims), _REQUEST_KEY, "left_semi"
    )
    observed, get_counts = observe_aggregates(
        outcomes, count_if(isnotnull("error")), count("*")
    )
    outcomes = stored(observed)
    write_sheets(
        judge_for_review(queue, lambda df: attach_assessments(df, outcomes)),
        sheet_path,
        per,
    )
    n_failed, n_claims = get_counts()
    level = logging.WARNING if n_failed else logging.INFO
    log.log(level, "The last call failed for %d of %d claims", n_failed, n_claims)
    return outcomes


def _get_earliest_responses(replies: DataFrame) -> DataFrame:
    responses = replies.where(isnull("error") & isnotnull("raw_response"))
    return first_per_key(responses, "doc_id", TIME_ORDER).select(
        "doc_id", "raw_response"
    )
