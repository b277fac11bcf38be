"""DuckDB SQL equivalents of the final results of the ``streams`` queries."""

from claimsift.queries.review_sql import EXPORT_REVIEW_QUEUES
from claimsift.queries.shared_sql import (
    PARSED_REPLIES,
    CLAIMS,
    CONFUSION_COUNTS,
    LABELLED_ROWS,
    LABELLED_SCORES,
    METRICS,
    LATEST_MODEL_SCORES,
)

STREAM_SILVER_LABELS = f"SELECT id, source_split, text, is_green_silver FROM {CLAIMS}"

STREAM_CLASS_COUNTS = f"""
SELECT source_split, coalesce(strftime(make_timestamp(epoch_us(published_at)), '%Y-%m'), 'unknown') AS pub_month,
       is_green_silver, count(*) AS n_rows
FROM {LABELLED_ROWS} GROUP BY ALL
"""

STREAM_SCORE_CLAIMS = f"""
SELECT id AS doc_id, p_green, u, u >= 0.9 AS needs_review, CASE WHEN needs_review THEN text END AS text
FROM {LATEST_MODEL_SCORES} LEFT JOIN {CLAIMS} USING (id)
"""

STREAM_TOP_UNCERTAIN = (
    f"SELECT run_id, review_rank, doc_id, p_green, u FROM ({EXPORT_REVIEW_QUEUES})"
)

STREAM_RUN_METRICS = f"""
SELECT *, {METRICS} FROM (SELECT run_id, {CONFUSION_COUNTS} FROM {LABELLED_SCORES} GROUP BY run_id)
"""

STREAM_JUDGE_HEALTH = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(replied_at))) AS hour_start,
       count(*) AS n_calls, count(*) FILTER (status = 'valid') AS n_valid, count(error) AS n_call_failed,
       n_calls - n_valid - n_call_failed AS n_invalid, n_valid = 0 AS all_failed
FROM {PARSED_REPLIES} GROUP BY hour_start
"""

STREAM_REVIEW_SHEET = f"""
SELECT queue_id, queue.doc_id, reply_id, llm_green_suggested, coalesce(llm_confidence, 'low') AS llm_confidence,
       coalesce(llm_rationale, 'Error generating response: no valid reply in time') AS llm_rationale
FROM (SELECT *, row_number() OVER () AS row_no FROM review_queue) AS queue
LEFT JOIN (SELECT * FROM {PARSED_REPLIES} WHERE status = 'valid') AS replies
    ON replies.doc_id = queue.doc_id AND epoch_us(replied_at) - epoch_us(queued_at) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY replied_at, reply_id) = 1
"""
