"""DuckDB reference SQL for the ``review`` queries."""

from claimsift.queries.shared_sql import CLAIMS, POOL_SCORES

_LATEST_POOL_SCORES = f"""(
    SELECT * FROM {POOL_SCORES} QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, run_id DESC) = 1
)"""

RANK_POOL_BY_UNCERTAINTY = f"""
SELECT run_id, id, u, row_number() OVER (PARTITION BY run_id ORDER BY u DESC NULLS LAST, id) AS review_rank
FROM (SELECT DISTINCT run_id, id FROM claim_scores WHERE split = 'pool_unlabeled')
LEFT JOIN {POOL_SCORES} USING (run_id, id)
"""

EXPORT_REVIEW_QUEUES = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY u DESC, id)::INTEGER AS review_rank,
       id AS doc_id, text, p_green, u, '' AS human_label_is_green, '' AS human_notes
FROM {POOL_SCORES} LEFT JOIN {CLAIMS} USING (id)
QUALIFY review_rank <= 100
"""

NEXT_REVIEW_BATCH = f"""
SELECT row_number() OVER (ORDER BY u DESC, id)::INTEGER AS review_rank, id AS doc_id, run_id, p_green, u
FROM {_LATEST_POOL_SCORES} WHERE id NOT IN (SELECT doc_id FROM review_queue)
QUALIFY review_rank <= 100
"""

TOP_UNCERTAIN_PER_APPLICANT = f"""
SELECT applicant_id, row_number() OVER (PARTITION BY applicant_id ORDER BY u DESC, id)::INTEGER AS review_rank,
       id AS doc_id, p_green, u
FROM {_LATEST_POOL_SCORES} JOIN {CLAIMS} USING (id) WHERE applicant_id IS NOT NULL
QUALIFY review_rank <= 100
"""

REVIEW_CSV_ROUND_TRIP = """
SELECT queue_id, doc_id, nullif(text, '') AS text, p_green, u,
       nullif(human_label_is_green, '') AS human_label_is_green, nullif(human_notes, '') AS human_notes
FROM review_queue
"""
