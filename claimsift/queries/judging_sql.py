"""DuckDB reference SQL for the ``judging`` queries."""

from claimsift.functions.replies import REPLY_SCHEMA
from claimsift.operators.judging import SYSTEM_MESSAGE
from claimsift.queries.review_sql import REVIEW_CSV_ROUND_TRIP
from claimsift.queries.shared_sql import (
    PARSED_REPLIES,
    CLAIMS,
    LATEST_VERDICTS,
    METRICS,
    VALID_SCORES,
    confusion_counts_sql,
)

_USER_MESSAGE = "'Claim Text:' || chr(10) || coalesce(text, '')"

_ASSESSMENT_OR_FALLBACK = """
    llm_green_suggested, coalesce(llm_confidence, 'low') AS llm_confidence,
    coalesce(llm_rationale, 'Error generating response: ' || coalesce(error, 'invalid reply')) AS llm_rationale
"""

_ATTEMPTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY replied_at, reply_id) AS attempt FROM {PARSED_REPLIES}
)"""

_EARLIEST_REPLIES = f"(SELECT * FROM {_ATTEMPTS} WHERE attempt = 1)"

JUDGE_REVIEW_QUEUE = f"""
SELECT queue_id, doc_id, text, p_green, u, {_ASSESSMENT_OR_FALLBACK}, human_label_is_green, human_notes
FROM ({REVIEW_CSV_ROUND_TRIP}) LEFT JOIN {_EARLIEST_REPLIES} USING (doc_id)
"""

RENDER_JUDGE_REQUESTS = f"""
SELECT queue_id, doc_id, $${SYSTEM_MESSAGE}$$ AS system_message, {_USER_MESSAGE} AS user_message,
       $${REPLY_SCHEMA}$$ AS reply_schema, 0::DOUBLE AS temperature, 256 AS max_tokens
FROM review_queue
"""

JUDGE_WITH_CLIENT = f"""
SELECT queue_id, doc_id,
       CASE WHEN n % 10 > 2 THEN n % 2 END::INTEGER AS llm_green_suggested,
       CASE WHEN n % 10 > 2 THEN ['low', 'medium', 'high'][n % 3 + 1] ELSE 'low' END AS llm_confidence,
       CASE WHEN n % 10 > 2 THEN left(message, 40) WHEN n % 10 = 0 THEN 'Error generating response: timeout'
            ELSE 'Error generating response: invalid reply' END AS llm_rationale
FROM (SELECT *, {_USER_MESSAGE} AS message, length(message) AS n FROM review_queue)
"""


def _length_verdict_sql(suffix: str, n: str) -> str:
    return f"""
    CASE WHEN {n} % 10 > 2 THEN {n} % 2 END::INTEGER AS label_{suffix},
    CASE WHEN {n} % 10 > 2 THEN ['low', 'medium', 'high'][{n} % 3 + 1] ELSE 'low' END AS confidence_{suffix}
    """


COMPARE_JUDGES = f"""
SELECT queue_id, doc_id, {_length_verdict_sql("a", "n")}, {_length_verdict_sql("b", "(n // 3)")},
       CASE label_a = label_b WHEN true THEN 'agree' WHEN false THEN 'disagree' ELSE 'incomplete' END AS outcome
FROM (SELECT *, length({_USER_MESSAGE}) AS n FROM review_queue)
"""

RESUME_JUDGING = """
SELECT doc_id,
       coalesce(saved, '{"llm_green_suggested":' || longest % 2 || ',"llm_confidence":"low","llm_rationale":"resumed"}')
           AS raw_response,
       saved IS NULL AS asked_now
FROM (SELECT doc_id, max(length(coalesce(text, ''))) AS longest FROM review_queue GROUP BY doc_id)
LEFT JOIN (
    SELECT doc_id, first(raw_response ORDER BY replied_at, reply_id) AS saved
    FROM judge_replies WHERE error IS NULL AND raw_response IS NOT NULL GROUP BY doc_id
) USING (doc_id)
"""

REJUDGE_AFTER_OUTAGE = f"""
WITH possible AS (SELECT DISTINCT doc_id, unnest([1, 2, 3]) AS attempt FROM review_queue),
outcomes AS (
    SELECT * REPLACE (CASE WHEN reply_id IS NULL THEN 'timeout' ELSE error END AS error)
    FROM possible LEFT JOIN {_ATTEMPTS} USING (doc_id, attempt)
)
SELECT doc_id, (3 + attempt)::INTEGER AS calls, {_ASSESSMENT_OR_FALLBACK} FROM outcomes
WHERE attempt = 3 OR NOT regexp_matches(coalesce(error, ''), '^(timeout|connection|status 429|status 5)')
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY attempt) = 1
"""

RETRY_FAILED_JUDGEMENTS = f"""
WITH used AS (
    SELECT doc_id, least(3, count(attempt), min(attempt) FILTER (status = 'valid')) AS attempt
    FROM (SELECT DISTINCT doc_id FROM review_queue) LEFT JOIN {_ATTEMPTS} USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, attempt::INTEGER AS attempts, {_ASSESSMENT_OR_FALLBACK}
FROM used LEFT JOIN {_ATTEMPTS} USING (doc_id, attempt)
"""

VALIDATE_JUDGE_REPLIES = f"SELECT * EXCLUDE (replied_at, error) FROM {PARSED_REPLIES}"

UPSERT_ASSESSMENTS = f"""
SELECT doc_id, reply_id, {_ASSESSMENT_OR_FALLBACK} FROM {PARSED_REPLIES}
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY status = 'valid' DESC, replied_at DESC, reply_id DESC) = 1
"""

ATTACH_LATEST_RESULTS = f"""
SELECT id, is_green_silver, run_id, p_green, llm_green_suggested, llm_confidence
FROM {CLAIMS}
LEFT JOIN (
    SELECT * FROM {VALID_SCORES} QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, run_id DESC) = 1
) USING (id)
LEFT JOIN {LATEST_VERDICTS} ON doc_id = id
"""

JUDGE_FAILURE_REPORT = f"""
SELECT queue_id, count(*) AS n_rows, count(*) FILTER (status = 'valid') AS n_valid, count(error) AS n_call_failed,
       count(status) - n_valid - n_call_failed AS n_invalid, n_rows - count(status) AS n_unanswered,
       (n_rows - n_valid) / n_rows AS fallback_share
FROM review_queue LEFT JOIN {_EARLIEST_REPLIES} USING (doc_id) GROUP BY queue_id
"""


def _normalize_text_sql(text_expr: str) -> str:
    lowercase_expr = f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return rf"regexp_replace({lowercase_expr}, '[ \t\r\n]+', ' ', 'g')"


RATIONALE_CITATION_CHECK = f"""
WITH stretches AS (
    SELECT reply_id, doc_id, {_normalize_text_sql("coalesce(text, '')")} AS claim,
           string_split({_normalize_text_sql("llm_rationale")}, '"') AS parts
    FROM {PARSED_REPLIES} JOIN {CLAIMS} ON doc_id = id WHERE status = 'valid'
), quotes AS (
    SELECT *, [parts[i] FOR i IN range(2, len(parts), 2) IF parts[i] <> ''] AS quotes FROM stretches
)
SELECT reply_id, doc_id, len(quotes)::INTEGER AS n_quotes,
       len([q FOR q IN quotes IF contains(claim, q)])::INTEGER AS n_found, n_found > 0 AS cites_claim
FROM quotes
"""

JUDGE_VERSUS_SILVER = f"""
SELECT *, {METRICS} FROM (
    SELECT llm_confidence, {confusion_counts_sql("is_green_silver", "llm_green_suggested")},
           count(*) FILTER (llm_green_suggested NOT IN (0, 1)) AS n_other
    FROM {LATEST_VERDICTS} JOIN {CLAIMS} ON doc_id = id GROUP BY llm_confidence
)
"""

JUDGE_CLASSIFIER_CONFLICTS = f"""
SELECT queue_id, doc_id, p_green, (p_green > 0.5)::INTEGER AS predicted,
       llm_green_suggested, llm_confidence, llm_rationale
FROM review_queue JOIN {LATEST_VERDICTS} USING (doc_id)
WHERE isfinite(p_green) AND p_green BETWEEN 0 AND 1 AND llm_green_suggested = 1 - predicted
"""
