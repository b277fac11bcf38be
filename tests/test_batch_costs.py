"""Check that streaming micro-batches never scan the full corpus or the full history of earlier batches.

The cost of rewriting a table each time it doubles in size is excluded. The claims, scores and replies are synthetic.
"""

import os
import random
from datetime import UTC, datetime, timedelta
from itertools import batched, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimsift.models.linear import LinearModel
from claimsift.schemas import EVAL
from claimsift.sources import lookup
from claimsift.sources.tables import read_table
from claimsift.sources.versioned import KeyedTable
from claimsift.streaming.judge import follow_review_sheet
from claimsift.streaming.runner import StreamTarget
from claimsift.streaming.scores import follow_run_metrics, score_arrivals
from tests.awkward_tables import reply_text
from tests.helpers import file_contents, metric_values, collect_sorted

N_CLAIMS = 2_000_000
IDS_PER_BATCH = 1_000
N_BATCHES = 6
_SAMPLED_IDS = random.Random(3).sample(range(N_CLAIMS), IDS_PER_BATCH * N_BATCHES)
RANDOM_ID_BATCHES = list(batched(_SAMPLED_IDS, IDS_PER_BATCH))


@pytest.fixture
def corpus(spark):
    return spark.range(N_CLAIMS).selectExpr(
        "id", "string(id) AS text", "int(id % 2) AS y02a"
    )


@pytest.fixture
def rows_looked_up(monkeypatch):
    """Return a function that lists the number of corpus rows read per micro-batch. Call it after the job finishes."""
    original_fetch = lookup.KeyLookup.fetch
    counters = []
    snapshots = []

    def record_and_fetch(table, keys_df):
        counters.append(table.rows_read)
        snapshots.append(table.rows_read.value)
        return original_fetch(table, keys_df)

    monkeypatch.setattr(lookup.KeyLookup, "fetch", record_and_fetch)
    return lambda: [
        after - before for before, after in pairwise([*snapshots, counters[-1].value])
    ]


@pytest.fixture
def arriving(spark, awkward_tables, tmp_path):
    """Return a factory for streams that use a standard table's schema and emit one list of rows per micro-batch."""

    def make_stream(table_name, batches):
        table_df = read_table(spark, awkward_tables, table_name)
        arrow_schema = table_df.limit(0).toArrow().schema
        (tmp_path / table_name).mkdir()
        for batch_id, rows in enumerate(batches):
            path = tmp_path / table_name / f"{batch_id}.parquet"
            pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)
            os.utime(path, (batch_id + 1, batch_id + 1))
        return (
            spark.readStream.schema(table_df.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / table_name))
        )

    return make_stream


@pytest.fixture
def rows_scanned_by(monkeypatch):
    """Spy on a method that returns a DataFrame, recording per result the rows read by Parquet scans of a column."""

    def spy_on(owner, method_name, column):
        original_method = getattr(owner, method_name)
        row_counts = []

        def record_scanned_rows(*args):
            df = original_method(*args)
            if df is not None:
                row_counts.append(
                    sum(
                        metric_values(
                            df, rf"Scan parquet.*\b{column}#", "numOutputRows"
                        )
                    )
                )
            return df

        monkeypatch.setattr(owner, method_name, record_scanned_rows)
        return row_counts

    return spy_on


def test_vector_batches_with_random_ids_avoid_full_corpus_scan(
    corpus, arriving, rows_looked_up, tmp_path
):
    vectors_df = arriving(
        "claim_vectors",
        [
            [{"id": n, "embedding": [1.0, -1.0]} for n in ids]
            for ids in RANDOM_ID_BATCHES
        ],
    )
    uncertain_model = LinearModel(intercept=0.0, weights=(1.0, 1.0))
    queued_df = score_arrivals(
        vectors_df,
        uncertain_model,
        corpus,
        StreamTarget(tmp_path / "job", partitions=2),
    ).finish()
    assert collect_sorted(queued_df.select("doc_id", "text")) == sorted(
        (n, str(n)) for ids in RANDOM_ID_BATCHES for n in ids
    )
    assert [
        IDS_PER_BATCH <= n_rows < 0.05 * N_CLAIMS for n_rows in rows_looked_up()
    ] == [True] * N_BATCHES


def test_score_batches_with_random_ids_avoid_full_corpus_scan(
    corpus, arriving, rows_looked_up, tmp_path
):
    batches = [
        [{"id": n, "run_id": 1, "split": EVAL, "p_green": 0.9} for n in ids]
        for ids in RANDOM_ID_BATCHES
    ]
    job = follow_run_metrics(
        arriving("claim_scores", batches),
        corpus,
        StreamTarget(tmp_path / "job", partitions=2),
    )
    n_green = sum(n % 2 for n in _SAMPLED_IDS)
    assert collect_sorted(job.finish().select("tp", "fp", "fn", "tn")) == [
        (n_green, len(_SAMPLED_IDS) - n_green, 0, 0)
    ]
    assert [
        IDS_PER_BATCH <= n_rows < 0.05 * N_CLAIMS for n_rows in rows_looked_up()
    ] == [True] * N_BATCHES


def test_lookup_skips_row_groups_without_requested_keys(spark, tmp_path):
    text_lookup = lookup.KeyLookup(
        spark.range(20_000).selectExpr("string(id) AS text", "id"), "id", tmp_path
    )
    requested_keys = set(range(5, 20_000, 1_000))
    for path in tmp_path.rglob("*.parquet"):
        data = bytearray(path.read_bytes())
        parquet_file = pq.ParquetFile(path)
        for row_group in range(parquet_file.num_row_groups):
            if requested_keys.isdisjoint(
                parquet_file.read_row_group(row_group)["id"].to_pylist()
            ):
                for column_chunk in map(
                    parquet_file.metadata.row_group(row_group).column, range(2)
                ):
                    start = column_chunk.data_page_offset
                    size = column_chunk.total_compressed_size
                    data[start : start + size] = bytes(size)
        path.write_bytes(data)
    assert collect_sorted(text_lookup.fetch(spark.range(5, 20_000, 1_000))) == sorted(
        (str(n), n) for n in requested_keys
    )


def test_restart_reuses_lookup_only_if_corpus_is_unchanged(spark, tmp_path):
    keys = ["", "007", "é", "k" * 10_000, None]
    claims_df = spark.createDataFrame(
        [(key, n) for n, key in enumerate(keys)] * 2, "id string, label int"
    ).coalesce(2)
    lookup.KeyLookup(claims_df, "id", tmp_path)
    original_files = file_contents(tmp_path)
    reopened_lookup = lookup.KeyLookup(claims_df.repartition(3), "id", tmp_path)
    assert file_contents(tmp_path) == original_files
    assert collect_sorted(reopened_lookup.fetch(claims_df)) == collect_sorted(
        claims_df.dropna().distinct()
    )
    for changed_df in (
        claims_df.selectExpr("id", "label + 1 AS label"),
        claims_df.limit(0),
    ):
        assert collect_sorted(
            lookup.KeyLookup(changed_df, "id", tmp_path).fetch(claims_df)
        ) == collect_sorted(changed_df.dropna().distinct())


def test_review_sheet_batches_do_not_scan_earlier_days(
    arriving, rows_scanned_by, tmp_path
):
    rows_scanned = rows_scanned_by(KeyedTable, "read", "reply_id")
    rows_per_day = 20
    daily_events = [
        [
            (
                day * rows_per_day + n,
                datetime(2025, 7, 1, tzinfo=UTC) + timedelta(days=day),
            )
            for n in range(rows_per_day)
        ]
        for day in range(N_BATCHES)
    ]
    queue_batches = [
        [{"doc_id": n, "queue_id": 1, "queued_at": ts} for n, ts in day]
        for day in daily_events
    ]
    reply_fields = {"raw_response": reply_text()}
    reply_batches = [
        [{"doc_id": n, "reply_id": n, "replied_at": ts} | reply_fields for n, ts in day]
        for day in daily_events
    ]
    target = StreamTarget(tmp_path / "job", partitions=2)
    job = follow_review_sheet(
        arriving("review_queue", queue_batches),
        arriving("judge_replies", reply_batches),
        target,
    )
    job.query.awaitTermination()
    assert len(rows_scanned) >= N_BATCHES and not any(rows_scanned)
    assert collect_sorted(job.current().select("doc_id", "reply_id")) == [
        (n, n) for n in range(N_BATCHES * rows_per_day)
    ]
    assert rows_scanned[-1] == N_BATCHES * rows_per_day
