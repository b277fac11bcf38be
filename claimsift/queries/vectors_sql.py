"""DuckDB SQL equivalents of the ``vectors`` queries."""

from claimsift.queries.shared_sql import (
    CLAIMS,
    CONFUSION_COUNTS,
    MARGIN,
    METRICS,
    LATEST_MODEL_SCORES,
    VALID_VECTORS,
)

EMBED_CLAIM_TEXTS = r"""
WITH tokens AS (
    SELECT DISTINCT id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+') AS tokens FROM patent_claims
), buckets AS MATERIALIZED (
    SELECT id, [('0x' || md5(token)[:8])::BIGINT % 64 FOR token IN tokens] AS buckets FROM tokens
), counts AS MATERIALIZED (
    SELECT id, [len([b FOR b IN buckets IF b = bucket]) FOR bucket IN range(64)] AS counts FROM buckets
), lengths AS MATERIALIZED (
    SELECT *, greatest(sqrt(list_sum([n * n FOR n IN counts])), 1) AS euclidean FROM counts
)
SELECT id, [(n / euclidean)::FLOAT FOR n IN counts] AS embedding FROM lengths
"""

ENCODING_BACKLOG = f"""
SELECT id, coalesce(text, '') AS text,
       CASE WHEN embedding IS NULL THEN 'missing' WHEN len(embedding) <> 64 THEN 'wrong_width'
            ELSE 'not_finite' END AS reason
FROM {CLAIMS} LEFT JOIN claim_vectors USING (id)
WHERE id NOT IN (SELECT id FROM {VALID_VECTORS})
"""

SCORE_WITH_SAVED_MODEL = f"""
SELECT id, p_green, (p_green > 0.5)::INTEGER AS predicted, u
FROM claim_vectors LEFT JOIN {LATEST_MODEL_SCORES} USING (id)
"""

COMPARE_SAVED_MODELS = f"""
SELECT model_id, tp, fp, fn, tn, {METRICS},
       row_number() OVER (ORDER BY f1_score DESC, model_id DESC)::INTEGER AS model_rank
FROM saved_models, LATERAL (
    SELECT {CONFUSION_COUNTS} FROM (
        SELECT is_green_silver, ({MARGIN} > 0)::INTEGER AS predicted
        FROM working_claims JOIN {VALID_VECTORS} USING (id) WHERE split = 'eval_silver'
    )
)
"""
