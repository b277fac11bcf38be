"""Tests for merging human labels and retraining. All votes, replies and malformed files are synthetic."""

from datetime import datetime

import pytest

from claimsift.cli import main
from claimsift.operators.human_labels import apply_human_labels
from claimsift.plans.human_review import run_merge_labels, run_retrain
from claimsift.queries import human
from claimsift.queries.shared_sql import VALID_VECTORS
from claimsift.schemas import EVAL, POOL, QUEUE_COLUMNS, TRAIN
from claimsift.sources.run_log import read_metrics_log, create_log_file
from claimsift.sources.tables import read_table, table_path
from tests.helpers import (
    assert_same_rows,
    row_multiset,
    read_csv_files,
    newton_fit,
    predict_probabilities,
    quality,
    collect_sorted,
    sql_rows,
)
from tests.literal_tables import claim, queued, reply, write_literal_tables


def test_only_unanimous_votes_override_silver_labels(spark, tmp_path):
    votes = [
        (1, " 1.0 "),
        (1, "1"),
        (2, "0"),
        (3, "1"),
        (4, "yes"),
        (4, "\t1"),
        (4, " "),
        (4, None),
        (99, "0"),
    ]
    tables = write_literal_tables(
        tmp_path,
        patent_claims=[claim(n, 1) for n in (1, 1, 2, 3, 4)],
        review_queue=[queued(claim_id, queue=5, cell=vote) for claim_id, vote in votes],
        queue_files=[(7, f"{','.join(QUEUE_COLUMNS)}\n3,,,,0.0,\n2,cut,1\n98,,,,1,\n")],
    )
    inputs = (
        read_table(spark, tables, name)
        for name in ("patent_claims", "review_queue", "queue_files")
    )
    merged = run_merge_labels(*inputs, tmp_path / "merged")
    assert collect_sorted(merged.labels) == [
        (1, 1, 1, 1, "confirmed"),
        (2, 1, 0, 0, "corrected"),
        (3, 1, None, 1, "disputed"),
        (4, 1, None, 1, "unreviewed"),
    ]
    assert collect_sorted(
        merged.quarantine.select("queue_id", "file_id", "doc_id", "defect")
    ) == [
        (None, 7, None, "wrong_cell_count"),
        (None, 7, 98, "unknown_id"),
        (5, None, 4, "not_a_vote"),
        (5, None, 4, "not_a_vote"),
        (5, None, 99, "unknown_id"),
    ]


def test_overrides_are_counted_per_source(spark, tmp_path):
    tables = {
        "review_queue": [queued(1, 0.5, cell="1")] * 2
        + [queued(2, 1.5, cell="0.0"), queued(3, 0.6, cell="no")],
        "judge_replies": [reply(1, 1, "0"), reply(2, 1, "7"), reply(3, 2, "1")],
        "patent_claims": [claim(3, 1)],
    }
    assert collect_sorted(
        human.reviewer_overrides(spark, write_literal_tables(tmp_path, **tables))
    ) == [
        ("classifier", 0, 0, 2, 0, 1, 1),
        ("judge", 0, 1, 0, 0, 2, 1),
        ("silver", 0, 0, 0, 0, 3, 0),
    ]


def test_reviewed_claims_move_to_train_split_unless_held_out(spark):
    rows = [
        (1, 0, TRAIN),
        (1, 0, TRAIN),
        (2, 0, POOL),
        (3, 0, EVAL),
        (3, 0, TRAIN),
        (4, 0, TRAIN),
        (4, 0, TRAIN),
    ]
    working_set = spark.createDataFrame(
        rows, "id long, is_green_silver int, split string"
    )
    labels = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 1), (4, None), (5, 0)], "id long, human_label int"
    )
    assert collect_sorted(apply_human_labels(working_set, labels)) == [
        (1, 1, TRAIN),
        (2, 1, TRAIN),
        (3, 0, EVAL),
        (4, 0, TRAIN),
        (4, 0, TRAIN),
        (5, 0, TRAIN),
    ]


def test_retrain_with_human_labels(spark, tables):
    human_labels = dict(
        human.merge_human_labels(spark, tables)
        .select("id", "human_label")
        .dropna()
        .collect()
    )
    vectors = dict(sql_rows(tables, f"SELECT * FROM {VALID_VECTORS}"))
    statement = f"SELECT id, is_green_silver, split FROM working_claims JOIN {VALID_VECTORS} USING (id)"
    working_set = sql_rows(tables, statement)
    eval_ids = {claim_id for claim_id, _, split in working_set if split == EVAL}
    train = [
        row[:2] for row in working_set if row[2] == TRAIN and row[0] not in human_labels
    ]
    train += [
        row
        for row in human_labels.items()
        if row[0] in vectors and row[0] not in eval_ids
    ]
    scored = [
        row
        for row in working_set
        if row[2] == EVAL or (row[2] == POOL and row[0] not in human_labels)
    ]
    coefficients = newton_fit(
        [vectors[claim_id] for claim_id, _ in train], [label for _, label in train]
    )
    p_green = predict_probabilities(
        coefficients, [vectors[row[0]] for row in scored]
    ).tolist()
    expected = [
        (row[0], row[2], p, 1 - 2 * abs(p - 0.5))
        for row, p in zip(scored, p_green, strict=True)
    ]
    assert human_labels
    assert_same_rows(
        human.retrain_with_human_labels(spark, tables).collect(),
        expected,
        tolerance=1e-5,
    )


def test_retrain_appends_to_log_and_writes_next_queue(spark, awkward_tables, tmp_path):
    history, working_set, vectors = (
        read_table(spark, awkward_tables, name)
        for name in ("evaluation_log", "working_claims", "claim_vectors")
    )
    log = tmp_path / "log.csv"
    labels = spark.createDataFrame([(102, 1)], "id long, human_label int")
    create_log_file(history, log)
    scored = run_retrain(
        working_set,
        vectors,
        labels,
        log,
        tmp_path / "queue",
        "second",
        7,
        at=datetime(2026, 1, 1),
    )
    scored_pdf = scored.toPandas()

    silver_labels = dict(
        working_set.where(f"split = '{EVAL}'").select("id", "is_green_silver").collect()
    )
    eval_pdf = scored_pdf[scored_pdf.split == EVAL]
    _, *exact_metrics = quality(
        [silver_labels[n] for n in eval_pdf.id], eval_pdf.p_green.to_numpy()
    )
    metrics = [round(value, 4) for value in exact_metrics]
    assert dict(row_multiset(read_metrics_log(spark, log))) == {
        **row_multiset(history),
        ("2026-01-01 00:00:00", "second", *metrics): 1,
    }
    [[header, *records]] = read_csv_files(tmp_path / "queue")
    assert tuple(header) == QUEUE_COLUMNS
    assert [float(record[3]) for record in records] == sorted(
        scored_pdf[scored_pdf.split == POOL].u, reverse=True
    )[:7]


def test_retrain_command_reads_merge_labels_output(spark, awkward_tables, tmp_path):
    def run_command(command, **options):
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    table_names = (
        "patent_claims",
        "review_queue",
        "queue_files",
        "working_claims",
        "claim_vectors",
    )
    corpus, queue, files, working_set, vectors = (
        table_path(awkward_tables, name) for name in table_names
    )
    run_command(
        "merge-labels",
        corpus=corpus,
        queue_rows=queue,
        queue_files=files,
        output=tmp_path,
    )
    outputs = {name: tmp_path / name for name in ("labels", "log", "queue")}
    run_command(
        "retrain", working_set=working_set, vectors=vectors, queue_size=3, **outputs
    )
    assert [len(file) for file in read_csv_files(tmp_path)] == [2, 4]
    with pytest.raises(SystemExit, match="needs both labels"):
        run_command(
            "retrain", working_set=working_set, vectors=vectors, width=3, **outputs
        )
