"""Tests that rewriting review sheets preserves annotator edits. All claims, verdicts and edits are synthetic."""

import csv

import pytest
from pyspark.sql.functions import expr

from claimsift.cli import main
from claimsift.operators.edits import carry_over_edits
from claimsift.schemas import queue_schema
from claimsift.sources.queue_files import read_existing_sheets
from claimsift.sources.review_csv import write_review_csv
from claimsift.sources.tables import table_path
from tests.helpers import row_multiset

FIELDS = "queue_id long, doc_id long, text string, u double, human_label_is_green string, human_notes string"
KEY = ["queue_id", "doc_id"]
NOTE = 'see "claim 2",\nline two'


def read_sheet_records(path):
    with path.open(newline="", encoding="utf-8-sig") as file:
        return list(csv.DictReader(file))


def edit_sheet_label(path, doc_id, label):
    """Set a claim's human label and notes, then rewrite the CSV with its row and column order reversed."""
    updates = {"human_label_is_green": label, "human_notes": NOTE}
    records = [
        record | updates if record["doc_id"] == doc_id else record
        for record in read_sheet_records(path)
    ]
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.DictWriter(file, list(reversed(records[0])))
        writer.writeheader()
        writer.writerows(reversed(records))


def test_each_edit_is_carried_over_once_to_matching_claim_and_queue(spark):
    queue_rows = [
        (1, 7, "a", 0.9),
        (1, 7, "b", 0.2),
        (2, 7, "a", 0.9),
        (None, 7, None, None),
        *[(1, 8, "c", 0.5)] * 500,
    ]
    edits = [
        ("1", None),
        ("0", "no"),
        (None, None),
        (None, "unsure"),
        *[(None, f"note {n}") for n in range(500)],
    ]
    existing_rows = [(*row, *edit) for row, edit in zip(queue_rows, edits, strict=True)]
    new_row = (1, 9, "d", 0.1, "1", None)
    unedited_row = (1, 10, "e", 0.1, None, "")
    queue = spark.createDataFrame(
        [*((*row, "1", None) for row in queue_rows), new_row], FIELDS
    )
    sheets = spark.createDataFrame([*existing_rows, unedited_row], FIELDS)
    assert row_multiset(carry_over_edits(queue, sheets, KEY)) == row_multiset(
        spark.createDataFrame([*existing_rows, new_row], FIELDS)
    )
    with pytest.raises(
        ValueError, match='500 filled rows, such as {"queue_id":1,"doc_id":8}'
    ):
        carry_over_edits(queue.where("doc_id != 8"), sheets, KEY)


@pytest.mark.parametrize(
    ("sheet", "file"),
    [("sheets", "sheets/queue_id={}/*.csv"), ("q{queue_id}.csv", "q{}.csv")],
)
def test_judge_rerun_preserves_edits(spark, tmp_path, sheet, file):
    def run_judge_command(n_claims):
        claims = [
            (n // 2, f"claim {n // 2}", 0.5, 1 - n / 100, None, None)
            for n in range(n_claims)
        ]
        queues = spark.createDataFrame(claims, queue_schema()).withColumn(
            "queue_id", expr("int(round(u * 100)) % 2")
        )
        write_review_csv(queues, tmp_path / "queues", per="queue_id")
        path_args = [
            f"--queue={tmp_path}/queues",
            f"--sheet={tmp_path}/{sheet}",
            f"--replies={tmp_path}/replies",
        ]
        main(["judge", *path_args, "--dry-run", "--keep-edits"])
        return [next(tmp_path.glob(file.format(queue_id))) for queue_id in (0, 1)]

    first_sheet, _ = run_judge_command(4)
    edit_sheet_label(first_sheet, "1", "0")
    columns = ("doc_id", "human_label_is_green", "human_notes")
    assert [
        [tuple(map(record.get, columns)) for record in read_sheet_records(path)]
        for path in run_judge_command(6)
    ] == [
        [("0", "", ""), ("1", "0", NOTE), ("2", "", "")],
        [("0", "", ""), ("1", "", ""), ("2", "", "")],
    ]


def test_pipeline_restart_preserves_edits(spark, awkward_tables, tmp_path):
    def run_pipeline(attempts):
        corpus = table_path(awkward_tables, "patent_claims")
        main(
            [
                "run",
                f"--corpus={corpus}",
                f"--output={tmp_path}",
                "--dry-run",
                "--keep-edits",
                "--attempts",
                attempts,
            ]
        )
        return next(tmp_path.glob("sheet/*.csv"))

    def read_edits(path):
        return sorted(
            (row["doc_id"], row["human_label_is_green"], row["human_notes"])
            for row in read_sheet_records(path)
        )

    sheet = run_pipeline("1")
    edit_sheet_label(sheet, read_sheet_records(sheet)[0]["doc_id"], "1")
    expected_edits = read_edits(sheet)
    assert read_edits(run_pipeline("2")) == expected_edits and not sheet.exists()


def test_malformed_sheet_raises_only_if_it_would_be_overwritten(spark, tmp_path):
    (tmp_path / "q1.csv").write_text("doc_id,human_label_is_green\n5,1\n")
    for name in ("q2.csv", "q1 backup.csv"):
        (tmp_path / name).write_text('doc_id,human_label_is_green\n6,0\n7,"cut off')
    queue = spark.sql("SELECT 1L AS queue_id, 5L AS doc_id")
    existing_sheets = read_existing_sheets(
        queue, tmp_path / "q{queue_id}.csv", "queue_id"
    )
    assert [
        tuple(row)
        for row in existing_sheets.select(*KEY, "human_label_is_green").collect()
    ] == [(1, 5, "1")]
    with pytest.raises(
        ValueError, match=r"record 2 of .*q2\.csv cannot be read \(open_quote\)"
    ):
        read_existing_sheets(queue, tmp_path / "q2.csv")
