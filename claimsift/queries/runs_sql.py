"""DuckDB reference SQL for the ``runs`` queries."""

from claimsift.queries.shared_sql import (
    CLAIMS,
    CONFUSION_COUNTS,
    LABELLED_SCORES,
    METRICS,
    VALID_SCORES,
)

RUN_METRICS = f"""
SELECT *, {METRICS} FROM (
    SELECT run_id, run_type, {CONFUSION_COUNTS}
    FROM scoring_runs LEFT JOIN {LABELLED_SCORES} USING (run_id) GROUP BY ALL
)
"""

APPEND_RUN_LOG = f"""
SELECT logged_at, run_type, precision_score, recall_score, f1_score FROM evaluation_log
UNION ALL
SELECT strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%d %H:%M:%S'), run_type,
       printf('%.4f', precision_score)::DOUBLE, printf('%.4f', recall_score)::DOUBLE, printf('%.4f', f1_score)::DOUBLE
FROM ({RUN_METRICS}) JOIN scoring_runs USING (run_id, run_type)
"""

METRICS_BY_APPLICANT = f"""
SELECT *, {METRICS} FROM (SELECT run_id, applicant_id, {CONFUSION_COUNTS} FROM {LABELLED_SCORES} GROUP BY ALL)
"""

RECALL_BY_FLAG = f"""
SELECT run_id, flag, count(*) AS n_green, count(*) FILTER (predicted = 1) AS n_found, n_found / n_green AS recall_score
FROM (SELECT run_id, predicted, unnest(set_flags) AS flag FROM {LABELLED_SCORES} WHERE is_green_silver = 1)
GROUP BY run_id, flag
"""

THRESHOLD_SWEEP = f"""
WITH counts AS (
    SELECT DISTINCT run_id, p_green AS threshold,
           count(*) FILTER (is_green_silver = 1) OVER above AS tp,
           count(*) FILTER (is_green_silver = 0) OVER above AS fp,
           count(*) FILTER (is_green_silver = 1) OVER (PARTITION BY run_id ORDER BY p_green) AS fn
    FROM {LABELLED_SCORES}
    WINDOW above AS (PARTITION BY run_id ORDER BY p_green GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1_score DESC, threshold) = 1 AS is_best
FROM (SELECT *, {METRICS} FROM counts)
"""

ERRORS_BY_UNCERTAINTY = f"""
SELECT *, n_wrong / n_claims AS error_rate,
       coalesce(sum(n_wrong) OVER (PARTITION BY run_id ORDER BY band DESC)
                / nullif(sum(n_wrong) OVER (PARTITION BY run_id), 0), 0) AS caught_share
FROM (
    SELECT run_id, least(floor(10 * u), 9)::INTEGER AS band,
           count(*) AS n_claims, count(*) FILTER (predicted <> is_green_silver) AS n_wrong
    FROM {LABELLED_SCORES} GROUP BY ALL
)
"""

RUN_PREDICTION_CHANGES = f"""
SELECT id, run_id, p_green, predicted,
       lag(run_id) OVER history AS previous_run_id, lag(p_green) OVER history AS previous_p_green
FROM {VALID_SCORES}
WINDOW history AS (PARTITION BY id ORDER BY scored_at, run_id)
QUALIFY predicted <> lag(predicted) OVER history
"""

# The exact counts that ``scoring_coverage_estimate`` approximates.
EXACT_SCORING_COVERAGE = f"""
SELECT run_type, count(*) AS n_deliveries, count(DISTINCT id) AS n_claims, count(DISTINCT applicant_id) AS n_applicants
FROM claim_scores JOIN scoring_runs USING (run_id) LEFT JOIN {CLAIMS} USING (id)
WHERE isfinite(p_green) AND p_green BETWEEN 0 AND 1 GROUP BY run_type
"""
