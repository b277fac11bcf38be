"""DuckDB reference SQL for the ``human`` queries."""

from claimsift.queries.shared_sql import CLAIMS, LATEST_VERDICTS, confusion_counts_sql

REVIEWER_OVERRIDES = f"""
WITH opinions AS (
    SELECT trim(human_label_is_green, ' ')::DOUBLE AS vote,
           unnest(['classifier', 'judge', 'silver']) AS source,
           unnest([CASE WHEN isfinite(p_green) AND p_green BETWEEN 0 AND 1 THEN (p_green > 0.5)::INTEGER END,
                   CASE WHEN llm_green_suggested IN (0, 1) THEN llm_green_suggested END,
                   is_green_silver]) AS opinion
    FROM review_queue LEFT JOIN {LATEST_VERDICTS} USING (doc_id) LEFT JOIN {CLAIMS} ON id = doc_id
    WHERE trim(human_label_is_green, ' ') IN ('0', '1', '0.0', '1.0')
)
SELECT source, {confusion_counts_sql("vote", "opinion")}, count(vote) - count(opinion) AS n_no_opinion,
       coalesce((fp + fn) / nullif(count(opinion), 0), 0) AS override_share
FROM (VALUES ('classifier'), ('judge'), ('silver')) AS sources(source) LEFT JOIN opinions USING (source)
GROUP BY source
"""
