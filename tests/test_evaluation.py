import math
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from claimsift.functions.metrics import round_half_even
from claimsift.operators.evaluation import (
    classification_metrics,
    f1_score,
    precision,
    recall,
    build_run_record,
)
from claimsift.operators.run_quality import bootstrap_f1
from claimsift.plans.scoring_runs import log_scoring_runs
from claimsift.plans.triage import run_triage
from claimsift.queries import runs
from claimsift.queries.runs_sql import APPEND_RUN_LOG, EXACT_SCORING_COVERAGE
from claimsift.queries.shared_sql import LABELLED_SCORES
from claimsift.sources.run_log import append_metrics_log, read_metrics_log
from claimsift.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    read_csv_files,
    file_contents,
    collect_sorted,
    sql_rows,
)


def make_predictions_df(spark, tp=0, fp=0, fn=0, tn=0):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return spark.createDataFrame(rows, "is_green_silver int, predicted int")


@pytest.mark.parametrize(
    ("counts", "logged"),
    [
        ((2, 1, 2, 9), (0.6667, 0.5, 0.5714)),
        ((25, 3, 7, 25), (0.8929, 0.7812, 0.8333)),
        ((0, 0, 3, 1), (0.0, 0.0, 0.0)),
        ((0, 0, 0, 0), (0.0, 0.0, 0.0)),
    ],
)
def test_run_record_contains_positive_class_metrics(spark, counts, logged):
    record = build_run_record(
        classification_metrics(make_predictions_df(spark, *counts)),
        "tuned",
        datetime(2026, 2, 3, 4, 5, 6, 7),
    )
    assert collect_sorted(record) == [("2026-02-03 04:05:06", "tuned", *logged)]


def test_precision_recall_and_f1(spark):
    df = make_predictions_df(spark, tp=2, fp=1, fn=2)
    assert [metric(df).first()[0] for metric in (precision, recall, f1_score)] == [
        2 / 3,
        1 / 2,
        4 / 7,
    ]


def test_round_half_even_matches_python_at_and_near_ties(spark):
    half_steps = [n / 20_000 for n in range(20_001)]
    values = half_steps + [
        math.nextafter(x, direction) for x in half_steps for direction in (0, 2)
    ]
    values += [random.Random(n).random() for n in range(1_000)]
    result = (
        spark.createDataFrame(pa.table({"x": values}))
        .select(round_half_even(col("x"), 4))
        .toArrow()
    )
    assert result.column(0).to_pylist() == [round(x, 4) for x in values]


def test_log_append_adds_one_file_per_run_and_preserves_existing_files(spark, tmp_path):
    path = tmp_path / "log"
    record = build_run_record(
        classification_metrics(make_predictions_df(spark, tp=1, fn=1)),
        'a, "b" ',
        datetime(2026, 1, 1),
    )
    assert read_metrics_log(spark, path).count() == 0
    append_metrics_log(record, path)
    files_before = file_contents(path)
    append_metrics_log(record, path)
    header = ["timestamp", "run_type", "precision", "recall", "f1_score"]
    assert (
        read_csv_files(path)
        == [[header, ["2026-01-01 00:00:00", 'a, "b" ', "1.0", "0.5", "0.6667"]]] * 2
    )
    assert files_before.items() < file_contents(path).items()
    assert collect_sorted(read_metrics_log(spark, path)) == collect_sorted(record) * 2


def test_reads_single_file_log(spark, tmp_path):
    path = tmp_path / "evaluation_log.csv"
    path.write_text(
        "timestamp,run_type,precision,recall,f1_score\n2024-01-01 10:00:00,baseline,0.5,0.25,0.3333\n"
    )
    assert collect_sorted(read_metrics_log(spark, path)) == [
        ("2024-01-01 10:00:00", "baseline", 0.5, 0.25, 0.3333)
    ]


def test_single_file_log_append_is_idempotent_per_entry(spark, tmp_path):
    path = tmp_path / "evaluation_log.csv"
    existing_text = "timestamp,run_type,precision,recall,f1_score\n2024-01-01 10:00:00,baseline,0.5,0.25,0.3333"
    path.write_text(existing_text)
    record = build_run_record(
        classification_metrics(make_predictions_df(spark, tp=1, fn=1)),
        'a, "b" ',
        datetime(2026, 1, 1),
    )
    for entry in ("first", "first", "second", None):
        append_metrics_log(record, path, entry)
    assert (
        path.read_text()
        == existing_text + '\n2026-01-01 00:00:00,"a, ""b"" ",1.0,0.5,0.6667' * 3 + "\n"
    )


def test_invalid_log_file_is_rejected_before_processing(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("day,weather\n")
    with pytest.raises(ValueError, match="no evaluation log"):
        run_triage(
            spark, tmp_path / "never read", tmp_path / "notes.csv", tmp_path / "queue"
        )


def test_restart_does_not_duplicate_logged_runs(spark, awkward_tables, tmp_path):
    history, all_runs, scores, corpus = (
        read_table(spark, awkward_tables, name)
        for name in ("evaluation_log", "scoring_runs", "claim_scores", "patent_claims")
    )
    for known_runs in (all_runs.where("run_id < 4"), all_runs, all_runs):
        append_metrics_log(history, tmp_path, entry="history")
        log_scoring_runs(known_runs, scores, corpus, tmp_path)
    assert_matches_sql(
        read_metrics_log(spark, tmp_path), awkward_tables, APPEND_RUN_LOG
    )


def test_f1_confidence_intervals_match_row_level_bootstrap(spark, tables):
    outcomes = defaultdict(list)
    statement = (
        f"SELECT run_id, is_green_silver, predicted FROM {LABELLED_SCORES} ORDER BY ALL"
    )
    for run_id, *outcome in sql_rows(tables, statement):
        outcomes[run_id].append(outcome)
    rows = collect_sorted(runs.f1_confidence_intervals(spark, tables))
    assert rows == collect_sorted(runs.f1_confidence_intervals(spark, tables))
    assert [row[0] for row in rows] == sorted(outcomes)
    for run_id, n_claims, f1, low, high in rows:
        labels, predicted = np.array(outcomes[run_id], dtype=np.int8).T
        indices = np.random.default_rng(0).integers(
            len(labels), size=(4_000, len(labels))
        )
        resampled = (
            2
            * (labels * predicted)[indices].sum(axis=1)
            / np.maximum((labels + predicted)[indices].sum(axis=1), 1)
        )
        bounds = np.percentile(resampled, [1, 5, 95, 99])
        assert (n_claims, f1) == (
            len(labels),
            2 * (labels * predicted).sum() / max((labels + predicted).sum(), 1),
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


@pytest.mark.parametrize(
    ("counts", "f1"), [({"tp": 4}, 1.0), ({"tn": 4}, 0.0), ({"fp": 4}, 0.0)]
)
def test_confidence_interval_has_zero_width_for_identical_rows(spark, counts, f1):
    assert collect_sorted(
        bootstrap_f1(make_predictions_df(spark, **counts), by=[])
    ) == [(4, f1, f1, f1)]


def test_coverage_estimates_are_close_to_exact_counts(spark, tables):
    exact = sql_rows(tables, EXACT_SCORING_COVERAGE)
    for estimated, expected in zip(
        collect_sorted(runs.scoring_coverage_estimate(spark, tables)),
        sorted(exact),
        strict=True,
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.02, abs=1)
