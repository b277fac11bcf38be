import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimsift.operators.labeling import silver_label
from claimsift.operators.sampling import sample_distinct, stable_split
from claimsift.operators.working_set import select_model_inputs
from claimsift.queries import streams, streams_sql
from claimsift.queries.shared_sql import CLAIMS, LABELLED_ROWS
from claimsift.schemas import ASSESSMENT_COLUMNS, EVAL, POOL, SHEET_COLUMNS, TRAIN
from claimsift.sources import lookup
from claimsift.sources.batches import replay_as_stream
from claimsift.sources.model_store import load_latest_model
from claimsift.sources.tables import read_table, table_path
from claimsift.sources.working_set import read_working_set
from claimsift.streaming import corpus, judge, scores
from claimsift.streaming.runner import StreamTarget, start_batches
from tests.awkward_tables import reply_text
from tests.helpers import assert_matches_sql, row_multiset, collect_sorted, sql_rows


@pytest.fixture
def stored(spark, awkward_tables):
    return lambda name: read_table(spark, awkward_tables, name)


@pytest.fixture
def run_with_stops(spark, stored, awkward_tables, tmp_path, monkeypatch):
    """Provide a runner that crashes and restarts a streaming job, then returns its final result.

    Each input table is streamed in reverse row order as three files. The job fails after writing the output of its
    second micro-batch, but before that batch is committed.
    """

    def start_with_failure(stream, target, handle, *args, **kwargs):
        def handle_then_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("made-up crash")

        return start_batches(stream, target, handle_then_crash, *args, **kwargs)

    def write_chunk(name, chunk_id):
        table = pq.read_table(table_path(awkward_tables, name))[::-1]
        chunk_size = len(table) // 3 + 1
        (tmp_path / name).mkdir(exist_ok=True)
        pq.write_table(
            table.slice(chunk_id * chunk_size, chunk_size),
            tmp_path / name / f"{chunk_id}.parquet",
        )

    def run(job, *table_names):
        def start_job(*chunk_ids):
            input_streams = []
            for name in table_names:
                for chunk_id in chunk_ids:
                    write_chunk(name, chunk_id)
                reader = spark.readStream.schema(stored(name).schema).option(
                    "maxFilesPerTrigger", 1
                )
                input_streams.append(reader.parquet(str(tmp_path / name)))
            return job(*input_streams, target=StreamTarget(tmp_path / "job"))

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            for module in (corpus, scores, judge):
                patch.setattr(module, "start_batches", start_with_failure)
            start_job(0, 1).finish()
        return start_job(2).finish()

    return run


def test_labels_survive_a_restart(run_with_stops, awkward_tables):
    result = run_with_stops(corpus.label_arrivals, "patent_claims")
    assert_matches_sql(result, awkward_tables, streams_sql.STREAM_SILVER_LABELS)


def test_class_counts_survive_a_restart(run_with_stops, awkward_tables):
    result = run_with_stops(corpus.count_arrivals, "patent_claims")
    assert_matches_sql(result, awkward_tables, streams_sql.STREAM_CLASS_COUNTS)


def test_sample_matches_batch_sample_after_restart(run_with_stops, stored):
    result = run_with_stops(
        partial(corpus.sample_arrivals, n_per_class=20), "patent_claims"
    )
    assert row_multiset(result) == row_multiset(
        sample_distinct(
            select_model_inputs(silver_label(stored("patent_claims"))), n_per_class=20
        )
    )


def test_splits_match_batch_assignment_after_restart(
    spark, stored, awkward_tables, tmp_path
):
    claims = replay_as_stream(spark, table_path(awkward_tables, "patent_claims"))
    corpus.split_arrivals(claims, StreamTarget(tmp_path)).finish()
    # Delete the last batch's commit files to simulate a crash after the write, so Spark reprocesses that batch.
    commit_files = [
        path
        for path in (tmp_path / "progress" / "commits").iterdir()
        if path.name.lstrip(".").startswith("2")
    ]
    for path in commit_files:
        path.unlink()
    restarted = corpus.split_arrivals(claims, StreamTarget(tmp_path))
    expected = row_multiset(
        stable_split(select_model_inputs(silver_label(stored("patent_claims"))))
    )
    assert (
        row_multiset(restarted.finish())
        == row_multiset(read_working_set(spark, tmp_path / "working_set"))
        == expected
    )
    assert commit_files and all(path.exists() for path in commit_files)


def test_scores_survive_a_restart(run_with_stops, stored, awkward_tables):
    model = load_latest_model(stored("saved_models"))
    claims = stored("patent_claims")
    result = run_with_stops(
        partial(scores.score_arrivals, model=model, corpus=claims), "claim_vectors"
    )
    assert_matches_sql(result, awkward_tables, streams_sql.STREAM_SCORE_CLAIMS)


def test_queues_survive_a_restart(run_with_stops, awkward_tables):
    result = run_with_stops(scores.follow_top_uncertain, "claim_scores")
    assert_matches_sql(result, awkward_tables, streams_sql.STREAM_TOP_UNCERTAIN)


def test_run_metrics_survive_a_restart(run_with_stops, stored, awkward_tables):
    claims = stored("patent_claims")
    result = run_with_stops(
        partial(scores.follow_run_metrics, corpus=claims), "claim_scores"
    )
    assert_matches_sql(result, awkward_tables, streams_sql.STREAM_RUN_METRICS)


def test_judge_health_survives_a_restart(run_with_stops, awkward_tables):
    result = run_with_stops(judge.follow_judge_health, "judge_replies")
    assert_matches_sql(result, awkward_tables, streams_sql.STREAM_JUDGE_HEALTH)


def test_review_sheet_survives_a_restart(run_with_stops, awkward_tables):
    sheet = run_with_stops(judge.follow_review_sheet, "review_queue", "judge_replies")
    assert tuple(sheet.columns[2:]) == SHEET_COLUMNS
    assessments = sheet.select("queue_id", "doc_id", "reply_id", *ASSESSMENT_COLUMNS)
    assert_matches_sql(assessments, awkward_tables, streams_sql.STREAM_REVIEW_SHEET)


def test_late_arriving_reply_updates_review_sheet(spark, stored, tmp_path):
    noon = datetime(2025, 7, 1, 12, tzinfo=UTC)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)

    def ingest_and_get_reply_ids(**rows_by_table):
        input_streams = []
        for name, rows in rows_by_table.items():
            schema = stored(name).schema
            path = str(tmp_path / name)
            spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
            input_streams.append(spark.readStream.schema(schema).parquet(path))
        return collect_sorted(
            judge.follow_review_sheet(*input_streams, StreamTarget(tmp_path / "job"))
            .finish()
            .select("reply_id")
        )

    def make_replies(timestamps_by_id):
        # These replies are synthetic test data.
        return [
            (reply_id, 1, timestamp, reply_text(), None)
            for reply_id, timestamp in timestamps_by_id.items()
        ]

    queue_row = (1, "text", 0.5, 1.0, None, None, 1, noon)
    out_of_window_replies = make_replies(
        {1: noon - microsecond, 2: noon + hour + microsecond}
    )
    assert ingest_and_get_reply_ids(
        review_queue=[queue_row], judge_replies=out_of_window_replies
    ) == [(None,)]
    assert ingest_and_get_reply_ids(
        review_queue=[], judge_replies=make_replies({3: noon + hour})
    ) == [(3,)]
    assert ingest_and_get_reply_ids(
        review_queue=[queue_row], judge_replies=make_replies({5: noon, 4: noon})
    ) == [(4,), (4,)]


def test_small_batch_lookup_reads_only_matching_row_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 2_000)
    claims = spark.range(40_000).selectExpr(
        "id % 20000 AS id", "string(id % 20000) AS text"
    )
    text_lookup = lookup.KeyLookup(claims, "id", tmp_path)
    for keys in ([], [3, 19_999], [7, 7, 9_000, 50_000], [12_345]):
        result, text_lookup.rows_read.value = (
            text_lookup.fetch(spark.createDataFrame([(n,) for n in keys], "id int")),
            0,
        )
        assert collect_sorted(result) == [
            (n, str(n)) for n in sorted(set(keys) - {50_000})
        ]
        assert text_lookup.rows_read.value <= lookup.ROWS_PER_GROUP * len(set(keys))


def test_time_range_filter_skips_gap_between_late_and_recent_rows(spark):
    hour = 3_600
    seconds = [10_000, 9_000_000, 9_001_000]
    batch_df = spark.createDataFrame([(second,) for second in seconds], "second long")
    n_rows, time_filter = judge.build_time_range_filter(batch_df, timedelta(hours=1))
    matched_seconds = {
        row.second
        for row in spark.range(0, 10**7, 100)
        .toDF("second")
        .where(time_filter)
        .collect()
    }
    assert n_rows == 3
    assert matched_seconds >= {
        second + offset for second in seconds for offset in range(-hour, hour + 1, 100)
    }
    assert len(matched_seconds) * 100 < 8 * hour


def test_stream_without_flag_columns_is_rejected_before_start(
    spark, awkward_tables, tmp_path
):
    claims = replay_as_stream(
        spark,
        table_path(awkward_tables, "patent_claims"),
        ["id", "source_split", "text"],
    )
    with pytest.raises(ValueError, match="no flag column"):
        corpus.label_arrivals(claims, StreamTarget(tmp_path))
    assert not spark.streams.active


@pytest.mark.parametrize("n_files", [1, 4, 7])
def test_replay_emits_each_row_exactly_once_across_batches(spark, tmp_path, n_files):
    spark.range(100, numPartitions=n_files).write.parquet(str(tmp_path / "table"))
    batches = []
    stream = replay_as_stream(spark, tmp_path / "table")
    start_batches(
        stream,
        StreamTarget(tmp_path),
        lambda batch_df, _: batches.append(batch_df.collect()),
    ).awaitTermination()
    assert len(batches) in (3, 4)
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))


def test_stream_balanced_sample(spark, tables):
    claims = sql_rows(tables, f"SELECT id, text, is_green_silver FROM {CLAIMS}")
    sample = streams.stream_balanced_sample(spark, tables).collect()
    assert Counter(sample) <= Counter(claims)
    for label in (0, 1):
        all_ids, sampled_ids = (
            np.array([row[0] for row in rows if row[2] == label])
            for rows in (claims, sample)
        )
        assert len(sampled_ids) == min(500, len(all_ids))
        assert abs(
            (sampled_ids <= np.median(all_ids)).sum() - len(sampled_ids) / 2
        ) <= 3 * math.sqrt(len(sampled_ids))


def test_stream_split_assignment(spark, tables):
    rows = row_multiset(streams.stream_split_assignment(spark, tables))
    assert Counter(row[:2] for row in rows.elements()) == Counter(
        sql_rows(tables, f"SELECT id, is_green_silver FROM {LABELLED_ROWS}")
    )
    claims = sorted(rows)
    assert len(claims) == len({row[0] for row in claims})
    for subset in (
        claims,
        claims[: len(claims) // 2],
        *([row for row in claims if row[1] == label] for label in (0, 1)),
    ):
        counts = Counter(row[2] for row in subset)
        for split, fraction in [(TRAIN, 0.7), (EVAL, 0.15), (POOL, 0.15)]:
            assert abs(counts[split] - fraction * len(subset)) <= 2.5 * math.sqrt(
                len(subset)
            )
