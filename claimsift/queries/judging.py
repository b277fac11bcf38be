"""Queries for calling the LLM judge and validating its replies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from claimsift.models.availability import CircuitBreaker, Waiting
from claimsift.models.clients import (
    JudgeClient,
    RetryPolicy,
    PerRowClient,
    judge_identity,
)
from claimsift.models.offline import (
    REPLAYED_JUDGE,
    LengthJudge,
    ScriptedEndpoint,
    reliable_judge,
    unreachable_judge,
    unreliable_judge,
)
from claimsift.operators import judge_audit
from claimsift.operators.assessments import (
    fallback_on_error,
    aggregate_recorded_calls,
    resolve_attempts,
)
from claimsift.operators.judging import build_judge_requests
from claimsift.plans.judge import (
    ClientAnswers,
    JudgeSettings,
    RecordedReplySource,
    judge_for_review,
    get_longest_text_per_claim,
    run_judge,
    run_judge_by_claim,
    write_sheets,
)
from claimsift.plans.judge_comparison import run_compare_judges
from claimsift.plans.replies import (
    get_assessment_table,
    upsert_replies,
    run_validate_replies,
)
from claimsift.plans.workflow import Workflow
from claimsift.runtime.workspace import create_scratch_folder, stored
from claimsift.schemas import ASSESSMENT_COLUMNS, QUEUE_COLUMNS
from claimsift.sources.batches import iter_batches
from claimsift.sources.review_csv import write_review_csv
from claimsift.sources.tables import read_table, table_path

# In-flight calls fail when an outage starts, so this limit also caps refused calls regardless of cluster size.
MOST_OPEN_CALLS = 64
CANDIDATE_JUDGE = LengthJudge(divisor=3)


def run_all_stages(spark: SparkSession, tables: str) -> DataFrame:
    """Run all three stages from corpus to review sheet with the dry-run judge, and return each row's outcome."""
    corpus_path = table_path(tables, "patent_claims")
    workflow = Workflow(
        spark,
        corpus_path,
        create_scratch_folder(spark, "run"),
        _build_parallel_settings(spark, unreliable_judge),
    )
    workflow.run()
    return workflow.outcomes()


def judge_review_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Run stage 3: build review sheets from the queues and recorded replies, keeping rows whose judging failed."""
    folder = create_scratch_folder(spark, "review")
    write_review_csv(
        _read_review_queue(spark, tables).select("queue_id", *QUEUE_COLUMNS),
        folder / "queues",
        per="queue_id",
    )
    reply_source = RecordedReplySource(_read_judge_replies(spark, tables))
    return run_judge(
        spark, folder / "queues", folder / "sheets", reply_source, per="queue_id"
    ).rows


def render_judge_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Build a chat request for each queued claim, ready for batch submission."""
    return build_judge_requests(
        _read_review_queue(spark, tables).select("queue_id", "doc_id", "text")
    )


def judge_with_client(
    spark: SparkSession, tables: str, client: JudgeClient = unreliable_judge
) -> DataFrame:
    """Call a judge client for all queued claims in parallel, validating replies and tolerating failed calls."""
    reply_source = ClientAnswers(
        _build_parallel_settings(spark, client), create_scratch_folder(spark, "replies")
    )
    return reply_source(_read_review_queue(spark, tables)).select(
        "queue_id", "doc_id", *ASSESSMENT_COLUMNS
    )


def resume_judging(
    spark: SparkSession, tables: str, client: JudgeClient = reliable_judge
) -> DataFrame:
    """Resume an interrupted judging run, calling the judge only for claims without a saved response."""
    reply_source = ClientAnswers(
        _build_parallel_settings(spark, client), create_scratch_folder(spark, "replies")
    )
    return reply_source.resume(
        _read_review_queue(spark, tables), _read_judge_replies(spark, tables)
    )


def rejudge_after_outage(
    spark: SparkSession,
    tables: str,
    client: JudgeClient | PerRowClient = REPLAYED_JUDGE,
    pause: float = 0.0,
) -> DataFrame:
    """Judge the queues during an outage and again after recovery, and return each claim's call count and assessment.

    By default, the recovered endpoint is simulated by replaying the recorded replies.
    """
    folder = create_scratch_folder(spark, "review")
    retry = RetryPolicy(pause=pause)
    queue = _read_review_queue(spark, tables).select("queue_id", *QUEUE_COLUMNS)
    recorded_calls = aggregate_recorded_calls(
        _read_judge_replies(spark, tables), retry.max_calls
    )
    claims = stored(
        get_longest_text_per_claim(queue).join(recorded_calls, "doc_id", "left")
    )
    for endpoint in (unreachable_judge, client):
        settings = replace(
            _build_parallel_settings(spark, endpoint),
            retry=retry,
            name=_get_shared_judge_name(client),
        )
        reply_source = ClientAnswers(settings, folder / "replies")
        outcomes = run_judge_by_claim(
            queue, claims, folder / "sheets", reply_source, per="queue_id"
        )
    return fallback_on_error(outcomes).select("doc_id", "calls", *ASSESSMENT_COLUMNS)


def judge_when_ready(
    spark: SparkSession,
    tables: str,
    client: JudgeClient = unreliable_judge,
    pause: float = 0.0,
) -> DataFrame:
    """Judge the queues only while the endpoint is available, and return each row's assessment and refused call count.

    Three runs share a reply cache. The endpoint stays down past the first run's readiness timeout, fails just after
    the second run's readiness check passes, and recovers while the third run is waiting.
    """
    folder = create_scratch_folder(spark, "review")
    queue = _read_review_queue(spark, tables).select("queue_id", *QUEUE_COLUMNS)
    concurrency = min(spark.sparkContext.defaultParallelism, MOST_OPEN_CALLS)
    settings = JudgeSettings(
        client,
        concurrency=concurrency,
        name=_get_shared_judge_name(client),
        breaker=CircuitBreaker(),
    )
    for endpoint, wait_policy in [
        (ScriptedEndpoint(client), Waiting(pause, limit=3 * pause)),
        (ScriptedEndpoint(client, checks=[True]), Waiting(pause, limit=3 * pause)),
        (ScriptedEndpoint(client, checks=[False] * 3, stays_up=True), Waiting(pause)),
    ]:
        reply_source = ClientAnswers(
            replace(settings, client=endpoint, waiting=wait_policy), folder / "replies"
        )
        summary = write_sheets(
            judge_for_review(queue, reply_source), folder / "sheets", per="queue_id"
        )
    outcomes = reply_source.with_refused_calls(
        summary.rows.select("queue_id", "doc_id", "text", *ASSESSMENT_COLUMNS)
    )
    return outcomes.select("queue_id", "doc_id", "refused_calls", *ASSESSMENT_COLUMNS)


def compare_judges(
    spark: SparkSession,
    tables: str,
    first: JudgeClient = unreliable_judge,
    second: JudgeClient = CANDIDATE_JUDGE,
) -> DataFrame:
    """Compare two judges' verdicts on every queued claim, caching each judge's replies separately."""
    folder = create_scratch_folder(spark, "comparison")
    queue = _read_review_queue(spark, tables).select("queue_id", "doc_id", "text")
    judges = [_build_parallel_settings(spark, client) for client in (first, second)]
    return run_compare_judges(
        queue, *judges, folder / "replies", folder / "verdicts"
    ).rows


def retry_failed_judgements(spark: SparkSession, tables: str) -> DataFrame:
    """Return each queued claim's first valid reply within three attempts, and the number of attempts used."""
    claims = _read_review_queue(spark, tables).select("doc_id").distinct()
    resolved = fallback_on_error(
        claims.join(
            resolve_attempts(_read_judge_replies(spark, tables)), "doc_id", "left"
        )
    )
    return resolved.select("doc_id", "attempts", *ASSESSMENT_COLUMNS).fillna(
        0, "attempts"
    )


def validate_judge_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Validate recorded replies against the reply schema, and quarantine invalid ones with the failure reason."""
    validated = run_validate_replies(
        _read_judge_replies(spark, tables),
        create_scratch_folder(spark, "checked-replies"),
    )
    return validated.select("reply_id", "doc_id", "status", *ASSESSMENT_COLUMNS)


def upsert_assessments(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the replies batch by batch into a table with one assessment per claim."""
    table = get_assessment_table(spark, create_scratch_folder(spark, "assessments"))
    replies = _read_judge_replies(spark, tables)
    for batch in list(iter_batches(replies, min_waves=3)) or [replies]:
        upsert_replies(table, batch)
    return table.read().select("doc_id", "reply_id", *ASSESSMENT_COLUMNS)


def attach_latest_results(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per claim with its silver label, latest score and latest valid verdict."""
    corpus = read_table(spark, tables, "patent_claims")
    scores = read_table(spark, tables, "claim_scores")
    return judge_audit.join_latest_results(
        corpus, scores, _read_judge_replies(spark, tables)
    )


def judge_failure_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count fallback rows per review sheet, so that an endpoint outage is not mistaken for a successful run."""
    return judge_audit.failures_by_queue(
        _read_review_queue(spark, tables), _read_judge_replies(spark, tables)
    )


def rationale_citation_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether the phrases quoted in the judge's rationales appear in the claim text."""
    return judge_audit.check_citations(
        _read_judge_replies(spark, tables), read_table(spark, tables, "patent_claims")
    )


def judge_versus_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the judge's agreement with the silver labels for each reported confidence level."""
    return judge_audit.agreement_by_confidence(
        _read_judge_replies(spark, tables), read_table(spark, tables, "patent_claims")
    )


def judge_classifier_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return queued claims where the judge and classifier disagree, for annotators to review first."""
    queue = _read_review_queue(spark, tables).select("queue_id", "doc_id", "p_green")
    return judge_audit.conflicts_with_classifier(
        queue, _read_judge_replies(spark, tables)
    )


def _read_review_queue(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "review_queue")


def _read_judge_replies(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "judge_replies")


def _get_shared_judge_name(client: JudgeClient | PerRowClient) -> str:
    """Return the judge's identity, or a fixed fallback name.

    A query's runs use one judge and a dedicated folder, so they can share replies even if the judge has no identity.
    """
    return judge_identity(client) or "the caller's judge"


def _build_parallel_settings(
    spark: SparkSession, client: JudgeClient | PerRowClient
) -> JudgeSettings:
    return JudgeSettings(client, concurrency=spark.sparkContext.defaultParallelism)
