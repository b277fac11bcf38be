"""DuckDB reference SQL for the ``corpus`` queries."""

from claimsift.queries.shared_sql import (
    CLAIMS,
    GREEN_FLAGS,
    LABELLED_ROWS,
    numeric_flag_sql,
    label_without,
)

LOAD_CORPUS_SPLIT = (
    "SELECT id, text, COLUMNS('^y02.*') FROM patent_claims WHERE source_split = 'train'"
)

SILVER_LABELS = f"SELECT id, source_split, is_green_silver FROM {LABELLED_ROWS}"

EXPORT_GREEN_CLAIMS = f"""
SELECT id, applicant_id, text, array_to_string(set_flags, ',') AS green_flags
FROM {LABELLED_ROWS} WHERE is_green_silver = 1
"""

FLAG_CONTRIBUTIONS = " UNION ALL ".join(f"""
    SELECT '{flag}' AS flag,
           count(*) FILTER ({numeric_flag_sql(flag)} > 0) AS n_set,
           count(*) FILTER ({numeric_flag_sql(flag)} < 0) AS n_negative,
           count(*) FILTER ({flag} IS NULL OR isnan({flag}::DOUBLE)) AS n_missing,
           count(*) FILTER ({label_without(flag)} <> {label_without()}) AS n_decisive
    FROM patent_claims
    """ for flag in GREEN_FLAGS)

CLASS_COUNTS_BY_APPLICANT = f"""
SELECT *, n_green / n_claims AS green_share,
       coalesce(n_green / nullif(sum(n_green) OVER (PARTITION BY pub_year), 0), 0) AS share_of_year
FROM (
    SELECT applicant_id, year(make_timestamp(epoch_us(published_at)))::INTEGER AS pub_year,
           count(*) AS n_claims, count(*) FILTER (is_green_silver = 1) AS n_green
    FROM {CLAIMS} GROUP BY ALL
)
"""
