"""Shared DuckDB subqueries and SQL fragments."""

GREEN_FLAGS = ("y02a", "y02b", "y02c", "y02d", "y02e", "y02p", "y02t", "y02w")


def numeric_flag_sql(flag: str) -> str:
    return f"CASE WHEN NOT isnan({flag}::DOUBLE) THEN {flag}::DOUBLE ELSE 0 END"


def label_without(excluded_flag: str | None = None) -> str:
    return f"({' + '.join(numeric_flag_sql(flag) for flag in GREEN_FLAGS if flag != excluded_flag)} > 0)::INTEGER"


def confusion_counts_sql(label: str, prediction: str) -> str:
    return f"""
    count(*) FILTER ({label} = 1 AND {prediction} = 1) AS tp, count(*) FILTER ({label} = 0 AND {prediction} = 1) AS fp,
    count(*) FILTER ({label} = 1 AND {prediction} = 0) AS fn, count(*) FILTER ({label} = 0 AND {prediction} = 0) AS tn
    """


_SET_FLAGS = ", ".join(
    f"CASE WHEN {numeric_flag_sql(flag)} > 0 THEN '{flag}' END" for flag in GREEN_FLAGS
)

LABELLED_ROWS = f"""(
    SELECT *, {label_without()} AS is_green_silver, [flag FOR flag IN [{_SET_FLAGS}] IF flag IS NOT NULL] AS set_flags
    FROM patent_claims
)"""

CLAIMS = f"(SELECT DISTINCT * FROM {LABELLED_ROWS})"

VALID_SCORES = """(
    SELECT DISTINCT *, (p_green > 0.5)::INTEGER AS predicted, 1 - 2 * abs(p_green - 0.5) AS u
    FROM claim_scores WHERE isfinite(p_green) AND p_green BETWEEN 0 AND 1
)"""

POOL_SCORES = f"(SELECT * FROM {VALID_SCORES} WHERE split = 'pool_unlabeled')"

LABELLED_SCORES = f"(SELECT * FROM {VALID_SCORES} JOIN {CLAIMS} USING (id) WHERE split = 'eval_silver')"

CONFUSION_COUNTS = confusion_counts_sql("is_green_silver", "predicted")

METRICS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
"""

VALID_VECTORS = """(
    SELECT id, embedding::DOUBLE[] AS embedding FROM claim_vectors
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)"""

MARGIN = "(intercept + list_sum([embedding[i] * weights[i] FOR i IN range(1, 65)]))"

LATEST_MODEL_SCORES = f"""(
    SELECT id, 1 / (1 + exp(-{MARGIN})) AS p_green, 1 - 2 * abs(p_green - 0.5) AS u
    FROM (
        SELECT *, (SELECT arg_max(intercept, model_id) FROM saved_models) AS intercept,
               (SELECT arg_max(weights, model_id) FROM saved_models) AS weights
        FROM {VALID_VECTORS}
    )
)"""

PARSED_REPLIES = """(
    WITH documents AS (
        SELECT DISTINCT *, CASE WHEN json_valid(raw_response) THEN raw_response ELSE 'null' END AS reply
        FROM judge_replies
    ), fields AS (
        SELECT *, json_type(reply, '$.llm_green_suggested') AS label_type,
               json_extract_string(reply, '$.llm_green_suggested') AS label_text,
               json_extract_string(reply, '$.llm_confidence') AS confidence,
               CASE WHEN label_type = 'BOOLEAN' THEN (label_text = 'true')::DOUBLE
                    WHEN label_type <> 'VARCHAR' OR regexp_full_match(label_text, '-?[0-9]+')
                    THEN try_cast(label_text AS DOUBLE) END AS label_number
        FROM documents
    )
    SELECT reply_id, doc_id, replied_at, error,
           CASE WHEN error IS NOT NULL THEN 'call_failed'
                WHEN json_type(reply) <> 'OBJECT' THEN 'not_object'
                WHEN (try_cast(label_number AS INTEGER) = label_number) IS NOT TRUE THEN 'bad_label'
                WHEN (confidence IN ('low', 'medium', 'high')) IS NOT TRUE THEN 'bad_confidence'
                WHEN json_type(reply, '$.llm_rationale') IS DISTINCT FROM 'VARCHAR' THEN 'bad_rationale'
                ELSE 'valid' END AS status,
           CASE WHEN status = 'valid' THEN try_cast(label_number AS INTEGER) END AS llm_green_suggested,
           CASE WHEN status = 'valid' THEN confidence END AS llm_confidence,
           CASE WHEN status = 'valid' THEN json_extract_string(reply, '$.llm_rationale') END AS llm_rationale
    FROM fields
)"""

LATEST_VERDICTS = f"""(
    SELECT * FROM {PARSED_REPLIES} WHERE status = 'valid'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY replied_at DESC, reply_id DESC) = 1
)"""
