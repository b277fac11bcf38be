import bisect
import csv
import io
import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from claimsift.operators.review import (
    rank_by_uncertainty,
    review_queue,
    top_uncertain,
    top_uncertain_with_text,
    with_uncertainty,
)
from claimsift.plans.scoring_runs import export_run_queues
from claimsift.queries import review
from claimsift.queries.shared_sql import POOL_SCORES
from claimsift.runtime.session import session_settings
from claimsift.schemas import QUEUE_COLUMNS, queue_schema
from claimsift.sources.queue_files import import_queue_files, read_queue_records
from claimsift.sources.review_csv import read_review_csv, write_review_csv
from claimsift.sources.tables import read_table
from tests.helpers import (
    row_multiset,
    read_csv_files,
    executed_plan,
    collect_sorted,
    sql_rows,
)

DECIMAL = re.compile(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?")
CSV_CHARACTERS = st.sampled_from('",\\\r\n\t #\0\N{BYTE ORDER MARK}a1')
CELLS = st.lists(
    st.text(CSV_CHARACTERS, max_size=6) | st.text(), min_size=150, max_size=150
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def pool_uncertainties(tables):
    by_run = defaultdict(list)
    for run_id, uncertainty in sql_rows(
        tables, f"SELECT run_id, u FROM {POOL_SCORES} ORDER BY u"
    ):
        by_run[run_id].append(uncertainty)
    return by_run


def assert_near_percentile(threshold, sorted_values, percent):
    min_rank = bisect.bisect_left(sorted_values, threshold) + 1
    max_rank = bisect.bisect_right(sorted_values, threshold)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - tolerance
        <= percent * len(sorted_values) / 100
        <= max_rank + tolerance
    )


def parse_with_python(file_id, text):
    """Parse a queue file with ``csv``; return the valid rows and the (file_id, record_no) of each malformed record."""
    sentinel = "end of file"
    buffer = io.StringIO(
        (text or "").removeprefix("\N{BYTE ORDER MARK}") + f"\n{sentinel}", newline=""
    )
    *records, last = filter(None, csv.reader(buffer))
    valid = []
    malformed = [] if last == [sentinel] or not records else [(file_id, len(records))]
    for record_no, cells in enumerate(records[1:], start=1):
        if (
            len(cells) == 6
            and re.fullmatch("[0-9]+", cells[0])
            and int(cells[0]) < 2**63
        ):
            scores = [
                float(cell) if DECIMAL.fullmatch(cell) else None for cell in cells[2:4]
            ]
            valid.append(
                (
                    file_id,
                    int(cells[0]),
                    cells[1] or None,
                    *scores,
                    cells[4] or None,
                    cells[5] or None,
                )
            )
        else:
            malformed.append((file_id, record_no))
    return valid, malformed


@pytest.mark.parametrize("operator", [top_uncertain, rank_by_uncertainty])
def test_ranking_breaks_ties_by_id_and_sorts_nulls_last(spark, operator):
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0, math.nan, None, 1.5]
    scores = spark.createDataFrame(
        enumerate(probabilities, start=1), "id long, p_green double"
    )
    ranked = collect_sorted(
        operator(with_uncertainty(scores)).select("review_rank", "id", "u")
    )
    assert [row[1:] for row in ranked] == [
        (3, 1),
        (2, 0.5),
        (4, 0.5),
        (1, 0),
        (5, 0),
        (6, None),
        (7, None),
        (8, None),
    ]


def test_global_top_k_avoids_full_sort(spark):
    scores = with_uncertainty(
        spark.range(1_000).withColumn("p_green", col("id") / 1_000)
    )
    assert "TakeOrderedAndProject(limit=100" in executed_plan(top_uncertain(scores))


def test_uncertainty_quantiles(spark, tables):
    values = pool_uncertainties(tables)
    rows = collect_sorted(review.uncertainty_quantiles(spark, tables))
    expected = [
        (run_id, percent, len(values[run_id]))
        for run_id in sorted(values)
        for percent in (10, 50, 90, 95, 99)
    ]
    assert [row[:3] for row in rows] == expected
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for run_id, percent, _, threshold in rows:
        assert_near_percentile(threshold, values[run_id], percent)


def test_approximate_review_share(spark, tables):
    rows = review.approximate_review_share(spark, tables).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        sql_rows(tables, f"SELECT run_id, id, u FROM {POOL_SCORES}")
    )
    for run_id, sorted_values in pool_uncertainties(tables).items():
        threshold = min(
            row.u for row in rows if row.run_id == run_id and row.needs_review
        )
        assert all(
            row.needs_review == (row.u >= threshold)
            for row in rows
            if row.run_id == run_id
        )
        assert_near_percentile(threshold, sorted_values, 95)


def test_export_writes_one_file_per_run_in_rank_order(spark, awkward_tables, tmp_path):
    scores, corpus = (
        read_table(spark, awkward_tables, name)
        for name in ("claim_scores", "patent_claims")
    )
    export_run_queues(scores, corpus, tmp_path)
    rows = collect_sorted(
        export_run_queues(scores.where("run_id <= 2"), corpus, tmp_path)
    )
    assert len(read_csv_files(tmp_path)) == 2
    for run_id in (1, 2):
        [[header, *records]] = read_csv_files(tmp_path / f"run_id={run_id}")
        assert tuple(header) == QUEUE_COLUMNS
        assert [(int(cells[0]), cells[1]) for cells in records] == [
            (r[2], r[3] or "") for r in rows if r[0] == run_id
        ]


@pytest.mark.parametrize("per", ["queue_id", None])
def test_oversized_queue_is_split_across_tasks_preserving_order(spark, tmp_path, per):
    rows = [(1, n, "a", n / 2_000) for n in range(1_000)] + [
        (1, 7_777, "copy", 0.3)
    ] * 1_000
    rows += [(queue_id, n, "b", n / 50) for queue_id in range(2, 12) for n in range(50)]
    scores = with_uncertainty(
        spark.createDataFrame(
            rows, "queue_id long, id long, text string, p_green double"
        )
    )
    queues = review_queue(scores, keep=per or ())
    write_review_csv(queues, tmp_path, per=per, rows_per_file=300)
    queue_dir = tmp_path / "queue_id=1" if per else tmp_path
    sort_keys = [
        (-float(cells[3]), int(cells[0]))
        for _, *records in read_csv_files(queue_dir)
        for cells in records
    ]
    rows_per_task = Counter()
    for path in queue_dir.glob("*.csv"):
        rows_per_task[path.name.split("-")[1]] += len(path.read_text().splitlines()) - 1
    assert sort_keys == sorted(sort_keys)
    assert (
        max(rows_per_task.values()) <= 300
        and max(map(len, read_csv_files(queue_dir))) <= 301
    )
    assert len(read_csv_files(tmp_path)) - len(read_csv_files(queue_dir)) == (
        10 if per else 0
    )
    assert row_multiset(
        read_review_csv(spark, tmp_path, per=per).fillna("")
    ) == row_multiset(queues)


@pytest.mark.parametrize("n_partitions", ["1", "4", "50"])
def test_queue_files_are_independent_of_shuffle_partition_count(
    spark, tmp_path, n_partitions
):
    queue = spark.createDataFrame(
        [(n, "a", 0.5, 1.0, "", "") for n in range(10)], queue_schema()
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
        write_review_csv(
            queue.withColumn("queue_id", lit(1)),
            tmp_path,
            per="queue_id",
            rows_per_file=9,
        )
    assert [
        [int(cells[0]) for cells in records] for _, *records in read_csv_files(tmp_path)
    ] == [list(range(9)), [9]]


def test_text_joined_after_ranking_matches_source_rows(spark):
    rows = [
        (1, "near", 0.5),
        (1, "near", 0.5),
        (1, "far", 0.9),
        (None, None, 0.6),
        (1, "other", 0.7),
    ]
    scored = with_uncertainty(
        spark.createDataFrame(rows, "id long, text string, p_green double")
    )
    top_df = top_uncertain_with_text(scored, scored, k=4).select(
        "id", "text", "p_green"
    )
    assert row_multiset(top_df) == Counter(rows[:2] + rows[3:])


@HYPOTHESIS_SETTINGS
@given(texts=CELLS, score=st.floats(allow_nan=False))
def test_csv_round_trip_preserves_text_and_score(spark, tmp_path_factory, texts, score):
    queue_dir = tmp_path_factory.mktemp("queue")
    rows = [
        (f"00{n}", text, score, 1 / (n + 1), None, text) for n, text in enumerate(texts)
    ]
    schema = queue_schema(StringType())
    write_review_csv(spark.createDataFrame(rows, schema), queue_dir)
    [[_, *records]] = read_csv_files(queue_dir)
    assert [(cells[1], cells[5]) for cells in records] == [
        (text, text) for text in texts
    ]
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert (
        list(map(tuple, read_review_csv(spark, queue_dir, schema).collect()))
        == expected
    )


def test_reads_manually_edited_queue_file(spark, tmp_path):
    write_review_csv(
        spark.createDataFrame([(1, "a\nb", 0.5, 1.0, "", "")], queue_schema()), tmp_path
    )
    [path], [[header, cells]] = tmp_path.glob("*.csv"), read_csv_files(tmp_path)
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, dialect="excel").writerows([header, [*cells[:4], "1", "sure"]])
    assert collect_sorted(read_review_csv(spark, tmp_path)) == [
        (1, "a\nb", 0.5, 1.0, "1", "sure")
    ]


def test_rejects_queue_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "queue.csv").write_text(
        "doc_id,text,u,p_green,human_label_is_green,human_notes\n1,a,1,0.5,,\n"
    )
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_review_csv(spark, tmp_path).collect()


def test_raw_queue_parsing_matches_python_csv_reader(spark, tables):
    parsed = [
        parse_with_python(*file)
        for file in sql_rows(tables, "SELECT file_id, csv_text FROM queue_files")
    ]
    assert row_multiset(review.read_queue_files(spark, tables)) == Counter(
        row for valid, _ in parsed for row in valid
    )
    malformed_df = review.broken_queue_records(spark, tables).select(
        "file_id", "record_no"
    )
    assert row_multiset(malformed_df) == Counter(
        record for _, records in parsed for record in records
    )


@HYPOTHESIS_SETTINGS
@given(
    texts=CELLS,
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ending=st.sampled_from(["\n", "\r\n"]),
)
def test_parses_arbitrary_text_from_python_csv_writer(spark, texts, quoting, ending):
    rows = [
        (n, text or None, 0.5, 1.0, None, text or None) for n, text in enumerate(texts)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=ending).writerows(
        [QUEUE_COLUMNS, *rows]
    )
    files = spark.createDataFrame(
        pa.table({"file_id": [1], "csv_text": [buffer.getvalue()]})
    )
    assert collect_sorted(read_queue_records(files).select(*QUEUE_COLUMNS)) == rows


def test_large_cell_with_quotes_and_newlines_is_not_truncated(spark):
    files = spark.createDataFrame(
        [(1, 'header\n1,"' + '""\n' * 500_000 + '",,,,')],
        "file_id long, csv_text string",
    )
    assert read_queue_records(files).first().text == '"\n' * 500_000


def test_malformed_records_are_quarantined_with_file_id(spark, tmp_path):
    # The malformed records are synthetic.
    texts = ['header\n1,a\n2E+10,a,,,,\n3,"cut\noff', "header\n4,whole,,,,\n"]
    valid_df, _ = import_queue_files(
        spark.createDataFrame(enumerate(texts), "file_id long, csv_text string"),
        tmp_path,
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantined=true"))
    assert collect_sorted(valid_df) == [(1, 4, "whole", None, None, None, None)]
    assert collect_sorted(
        quarantine_df.select("file_id", "record_no", "defect", "raw_record")
    ) == [
        (0, 1, "wrong_cell_count", "1,a"),
        (0, 2, "bad_doc_id", "2E+10,a,,,,"),
        (0, 3, "open_quote", '3,"cut\noff'),
    ]
