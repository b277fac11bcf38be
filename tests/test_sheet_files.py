"""Tests for exporting review sheets as single files and importing the annotated sheets. All data is synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    substring_index,
    transform,
    when,
)

from claimsift.cli import main
from claimsift.functions.csv_text import parse_csv_cells
from claimsift.plans.human_review import run_collect_sheets
from claimsift.runtime.locations import OwnedFolder
from claimsift.runtime.session import session_settings
from claimsift.schemas import QUEUE_COLUMNS, SHEET_COLUMNS
from claimsift.sources import review_csv
from claimsift.sources.csv_records import read_csv_records
from claimsift.sources.review_csv import (
    read_review_csv,
    write_review_csv,
    write_review_files,
)
from claimsift.sources.tables import read_table, table_path
from tests.helpers import row_multiset, read_csv_files, collect_sorted


@pytest.fixture
def queues(spark, awkward_tables):
    return read_table(spark, awkward_tables, "review_queue").select(
        "queue_id", *QUEUE_COLUMNS
    )


def write_spreadsheet_csv(path, records):
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(records)


def test_large_queue_is_written_in_parallel_to_single_sorted_file(
    spark, tmp_path, monkeypatch
):
    # A third of the large queue consists of duplicates of one row.
    numbered = spark.range(250_300).selectExpr(
        "if(id < 250000, 1, 2 + id % 3) AS queue_id", "id * sign(id % 3) AS n"
    )
    text_expr = "format_string('claim %d,\\n\"quoted\"', int(n))"
    df = numbered.selectExpr(
        "queue_id", "bigint(n)", text_expr, "0.5D", "n * 7919 % 1000 / 1000", "''", "''"
    )
    original_remove = OwnedFolder.remove
    part_sizes = []

    def record_sizes_and_remove(folder):
        if folder.name.startswith("parts-"):
            part_sizes.extend(
                part.stat().st_size
                for part in Path(folder.uri().removeprefix("file:")).iterdir()
            )
        original_remove(folder)

    monkeypatch.setattr(OwnedFolder, "remove", record_sizes_and_remove)
    write_review_csv(df.toDF("queue_id", *QUEUE_COLUMNS), tmp_path, per="queue_id")
    [header, *records], *other_files = read_csv_files(tmp_path)
    expected_ids = sorted(
        (n if n % 3 else 0 for n in range(250_000)),
        key=lambda n: (-(n * 7919 % 1000), n),
    )
    assert (
        tuple(header) == QUEUE_COLUMNS
        and [len(file) for file in other_files] == [101] * 3
    )
    assert [cells[:2] for cells in records] == [
        [str(n), f'claim {n},\n"quoted"'] for n in expected_ids
    ]
    assert len(part_sizes) == 8 and max(part_sizes) < 0.2 * sum(part_sizes)


@pytest.mark.parametrize("per", ["queue_id", None])
def test_single_task_and_parallel_writes_are_byte_identical(
    spark, queues, tmp_path, monkeypatch, per
):
    def write_and_read_bytes(df):
        write_review_csv(df, tmp_path, per=per)
        return sorted(
            (path.parent, path.read_bytes()) for path in tmp_path.rglob("*.csv")
        )

    df = queues if per else queues.drop("queue_id")
    single_task_output = write_and_read_bytes(df)
    write_and_read_bytes(queues.withColumn("queue_id", lit(999)))
    monkeypatch.setattr(review_csv, "ROWS_PER_TASK", 1)
    assert write_and_read_bytes(df) == single_task_output
    assert read_review_csv(spark, tmp_path, per=per).count() == df.count()


def test_single_file_write_overwrites_only_target_and_only_on_success(queues, tmp_path):
    path = tmp_path / "my sheets" / "review 1%.csv"
    df = queues.drop("queue_id")
    write_review_csv(df, path)
    (path.parent / "thesis.txt").write_text("mine")
    original_bytes = path.read_bytes()
    with pytest.raises(PySparkException, match="stop"):
        write_review_csv(
            df.withColumn("text", raise_error("stop").cast("string")), path
        )
    assert (
        path.read_bytes() == original_bytes
        and len(read_csv_files(tmp_path)[0]) == 1 + df.count()
    )
    write_review_csv(df.limit(0), path)
    assert read_csv_files(tmp_path) == [[list(QUEUE_COLUMNS)]]
    assert sorted(file.name for file in path.parent.iterdir()) == [
        path.name,
        "thesis.txt",
    ]
    with pytest.raises(FileExistsError, match="is a folder"):
        write_review_files(df, path.parent)


def test_path_template_names_files_by_escaped_queue_id(queues, tmp_path):
    with pytest.raises(ValueError, match="must hold {queue_id}"):
        write_review_csv(queues, tmp_path / "all.csv", per="queue_id")
    teams = queues.withColumn(
        "queue_id", when(col("queue_id") == 1, "../up").otherwise("b")
    )
    write_review_csv(teams, tmp_path / "{queue_id}.csv", per="queue_id")
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "%2E%2E%2Fup.csv",
        "b.csv",
    ]
    assert [len(file) - 1 for file in read_csv_files(tmp_path)] == [
        n for _, n in collect_sorted(teams.groupBy("queue_id").count())
    ]


@pytest.mark.parametrize("block_bytes", ["150", "1000000"])
def test_records_match_python_csv_reader_regardless_of_input_splits(
    spark, tmp_path, block_bytes
):
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        ",",
        ',"',
        '",',
        "\n",
        "\r\n",
        "a",
        "é ",
        "\n" * 3,
        "long line " * 8,
    ]
    texts = [
        "".join(rng.choices(tokens, [4, 2, 4, 4, 4, 6, 4, 6, 2, 1, 1], k=900)) + 'x"'
        for _ in range(3)
    ]
    texts += ['id,"' + "one of many lines\r\n" * 100 + '"\r\n\r\nlast', ""]
    expected = []
    for file_no, text in enumerate(texts):
        (tmp_path / f"{file_no}.csv").write_text(text, "utf-8-sig", newline="")
        records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (f"{file_no}.csv", record_no, cells)
            for record_no, cells in enumerate(records)
        ]
    cells = transform(
        parse_csv_cells(col("raw_record")), lambda cell: coalesce(cell, lit(""))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        actual = read_csv_records(spark, [tmp_path]).select(
            substring_index("file", "/", -1), "record_no", cells
        )
        assert collect_sorted(actual) == expected


def test_collect_sheets_merges_labels_and_quarantines_invalid_records(spark, tmp_path):
    def make_row(doc_id, vote, notes="", suggested="1.0"):
        return [
            doc_id,
            "two\r\nlines",
            "0.5",
            "1",
            suggested,
            "high",
            "why",
            vote,
            notes,
        ]

    sheets_dir = tmp_path / "sheets"
    sheets_dir.mkdir()
    first = [
        make_row(1, " 1.0", "b"),
        make_row(1, "", "Z\r\n z "),
        make_row(2, "0"),
        make_row(3, "yes", "NA"),
        make_row(-9, ""),
    ]
    write_spreadsheet_csv(
        sheets_dir / "first +.csv",
        [SHEET_COLUMNS, *first, ["4", "short"], make_row("4E+10", "1")],
    )
    second = [
        ["human_label_is_green", "by", "doc_id", "human_notes"],
        ["1", "me", "2", ""],
        ["1", "me", "1", "b"],
    ]
    write_spreadsheet_csv(sheets_dir / "second.csv", second)
    (sheets_dir / "third.csv").write_text('doc_id,human_label_is_green\n8,0\n4,"1')
    (sheets_dir / "weather.csv").write_text("doc_id;human_label_is_green\n4;1\n")
    corpus = spark.createDataFrame(
        [(1, 0), (2, 0), (2, 0), (3, 0), (4, 1)], "id long, y02a int"
    ).coalesce(1)

    labels, quarantine_df = run_collect_sheets(
        corpus, [sheets_dir], tmp_path / "merged"
    )
    assert collect_sorted(labels) == [
        (-9, 1, 1, "why", None, [], None),
        (1, 3, 1, "why", 1, ["Z\r\n z ", "b"], 1),
        (2, 2, 1, "why", None, [], 0),
        (3, 1, 1, "why", None, ["NA"], 0),
        (8, 1, None, None, 0, [], 0),
    ]
    assert collect_sorted(quarantine_df.select("file", "record_no", "defect")) == [
        (f"file:{sheets_dir}/first +.csv", 4, "not_a_vote"),
        (f"file:{sheets_dir}/first +.csv", 6, "wrong_cell_count"),
        (f"file:{sheets_dir}/first +.csv", 7, "bad_doc_id"),
        (f"file:{sheets_dir}/third.csv", 2, "open_quote"),
        (f"file:{sheets_dir}/weather.csv", 1, "unknown_header"),
    ]


def test_single_file_sheet_round_trips_through_cli(
    spark, queues, awkward_tables, tmp_path
):
    def run_cli(command, *options, **paths):
        main(
            [
                command,
                *options,
                *(
                    f"--{name.replace('_', '-')}={tmp_path / path}"
                    for name, path in paths.items()
                ),
            ]
        )

    table_names = ("patent_claims", "working_claims", "claim_vectors")
    corpus, working, vectors = (
        table_path(awkward_tables, name) for name in table_names
    )
    write_review_csv(
        queues.where("queue_id = 1").drop("queue_id"), tmp_path / "queue.csv"
    )
    run_cli(
        "judge",
        "--dry-run",
        queue="queue.csv",
        sheet="out/review.csv",
        replies="replies",
    )
    [[header, *records]] = read_csv_files(tmp_path / "out")
    write_spreadsheet_csv(
        tmp_path / "out/review.csv",
        [header, *([*cells[:7], "1", ""] for cells in records)],
    )
    run_cli("merge-labels", sheets="out/review.csv", corpus=corpus, output="merged")
    labels = spark.read.parquet(str(tmp_path / "merged/labels"))
    assert row_multiset(labels.select("doc_id", "is_green")) == {
        (int(cells[0]), 1): 1 for cells in records
    }
    run_cli(
        "retrain",
        working_set=working,
        vectors=vectors,
        labels="merged/labels",
        log="log",
        queue="next/queue.csv",
    )
    [[_, *queued]] = read_csv_files(tmp_path / "next")
    assert queued and {cells[0] for cells in queued}.isdisjoint(
        cells[0] for cells in records
    )
