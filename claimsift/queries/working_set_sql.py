"""DuckDB SQL equivalents of the ``working_set`` queries."""

from claimsift.queries.shared_sql import CLAIMS, LABELLED_ROWS

STORE_AND_LOAD_SPLIT = (
    "SELECT id, text, is_green_silver FROM working_claims WHERE split = 'train_silver'"
)

WORKING_SET_COUNTS = """
SELECT 'split' AS report, row_number() OVER (ORDER BY count(*) DESC, split)::INTEGER AS line_no,
       split, NULL::INTEGER AS is_green_silver, count(*) AS n_rows
FROM working_claims GROUP BY split
UNION ALL
SELECT 'label', row_number() OVER (ORDER BY count(*) DESC, is_green_silver)::INTEGER, NULL, is_green_silver, count(*)
FROM working_claims GROUP BY is_green_silver
UNION ALL
SELECT 'split_label', row_number() OVER (ORDER BY split, count(*) DESC, is_green_silver)::INTEGER,
       split, is_green_silver, count(*)
FROM working_claims GROUP BY split, is_green_silver
"""

PREVIEW_TRAINING_ROWS = (
    "SELECT * FROM working_claims WHERE split = 'train_silver' ORDER BY id LIMIT 5"
)

RELABEL_WORKING_SET = f"""
SELECT id, split, working.is_green_silver AS old_label,
       coalesce(claims.is_green_silver, working.is_green_silver) AS is_green_silver,
       CASE WHEN claims.is_green_silver IS NULL THEN 'missing'
            WHEN claims.is_green_silver = working.is_green_silver THEN 'same' ELSE 'changed' END AS status
FROM working_claims AS working LEFT JOIN {CLAIMS} AS claims USING (id)
"""

EXTEND_POOL = f"""
SELECT id, text, is_green_silver, split, false AS added FROM working_claims
UNION ALL
SELECT id, text, is_green_silver, 'pool_unlabeled', true FROM {LABELLED_ROWS}
WHERE source_split = 'train' AND id NOT IN (SELECT id FROM working_claims)
"""
