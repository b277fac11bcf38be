import logging
import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from claimsift.operators.working_set import (
    label_counts,
    split_counts,
    split_label_counts,
)
from claimsift.plans.prepare import (
    PrepareSettings,
    run_extend_pool,
    run_prepare,
    run_relabel,
)
from claimsift.queries.shared_sql import LABELLED_ROWS
from claimsift.queries.working_set import prepare_working_set
from claimsift.runtime.locations import Location
from claimsift.runtime.session import session_settings
from claimsift.schemas import EVAL, LABEL, POOL, TRAIN
from claimsift.sources.tables import read_table, source_file
from claimsift.sources.working_set import (
    read_working_set,
    revise_working_set,
    write_working_set,
)
from tests.helpers import (
    row_multiset,
    executed_plan,
    file_contents,
    collect_sorted,
    sql_rows,
)

ROWS = [
    (1, "a", 1, TRAIN),
    (1, "a", 1, TRAIN),
    (1, "a", 1, EVAL),
    (2, "", 0, TRAIN),
    (3, None, 1, POOL),
]


@pytest.fixture
def working(spark):
    return spark.createDataFrame(
        ROWS, "id long, text string, is_green_silver int, split string"
    ).coalesce(2)


@pytest.fixture
def saved(working, tmp_path):
    write_working_set(working, tmp_path)
    return tmp_path


@pytest.fixture
def new_release(spark):
    rows = [(1, "x", 0), (1, "x", 0), (2, "y", 0), (4, "a", 1), (4, "a", 1)]
    return spark.createDataFrame(rows, "id long, text string, y02a int")


def test_prepare_working_set(spark, tables):
    corpus = sql_rows(
        tables,
        f"SELECT id, text, is_green_silver FROM {LABELLED_ROWS} WHERE source_split = 'train'",
    )
    rows = prepare_working_set(spark, tables).collect()
    n_per_class = min(25_000, *Counter(row[2] for row in corpus).values())
    n_train = round(0.7 * (2 * n_per_class))
    n_eval = round((2 * n_per_class - n_train) / 2)
    assert Counter(row[:3] for row in rows) <= Counter(corpus)
    assert Counter(row[LABEL] for row in rows) == {0: n_per_class, 1: n_per_class}
    assert Counter(row.split for row in rows) == {
        TRAIN: n_train,
        EVAL: n_eval,
        POOL: 2 * n_per_class - n_train - n_eval,
    }
    for split in (TRAIN, EVAL, POOL):
        class_counts = Counter(row[LABEL] for row in rows if row.split == split)
        assert abs(class_counts[0] - class_counts[1]) <= 5 * math.sqrt(
            class_counts.total()
        )


def test_prepare_preserves_all_columns_and_logs_summary(
    spark, awkward_tables, tmp_path, caplog
):
    corpus = read_table(spark, awkward_tables, "patent_claims")
    with caplog.at_level(logging.INFO, "claimsift"):
        run_prepare(corpus, tmp_path, PrepareSettings(class_size=10))
    output_df = spark.read.parquet(str(tmp_path))
    assert output_df.columns == [*corpus.columns, LABEL, "split"]
    assert output_df.count() == 20
    assert "split_label" in caplog.text and "Five training rows" in caplog.text
    with pytest.raises(ValueError, match="cannot draw 5000"):
        run_prepare(corpus, tmp_path, PrepareSettings(class_size=5_000))
    assert read_working_set(spark, tmp_path).count() == 20


def test_counts_are_sorted_descending(working):
    assert split_counts(working).collect() == [(TRAIN, 3), (EVAL, 1), (POOL, 1)]
    assert label_counts(working).collect() == [(1, 4), (0, 1)]
    assert split_label_counts(working).collect() == [
        (EVAL, 1, 1),
        (POOL, 1, 1),
        (TRAIN, 1, 2),
        (TRAIN, 0, 1),
    ]


def test_reading_one_split_uses_partition_pruning(spark, saved):
    assert "PartitionFilters: [isnotnull(split" in executed_plan(
        read_working_set(spark, saved, EVAL)
    )


def test_write_overwrites_all_existing_partitions(spark, working, saved, new_release):
    run_relabel(spark, saved, new_release)
    run_extend_pool(spark, saved, new_release)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_working_set(working.where(col("split") == EVAL), saved)
    assert collect_sorted(read_working_set(spark, saved)) == [(1, "a", 1, EVAL)]
    assert [path.name for path in saved.iterdir() if path.is_dir()] == [f"split={EVAL}"]


def test_empty_working_set_can_be_read(spark, working, tmp_path):
    write_working_set(working.limit(0), tmp_path)
    assert read_working_set(spark, tmp_path, TRAIN).collect() == []


def test_relabel_preserves_text_and_is_idempotent(spark, saved, new_release):
    statuses = [
        row_multiset(run_relabel(spark, saved, new_release).select("status"))
        for _ in range(2)
    ]
    assert statuses == [
        {("changed",): 3, ("same",): 1, ("missing",): 1},
        {("same",): 4, ("missing",): 1},
    ]
    assert row_multiset(read_working_set(spark, saved)) == Counter(
        (i, text, int(i == 3), split) for i, text, _, split in ROWS
    )


def test_failed_update_leaves_working_set_unchanged(spark, saved):
    def failing_transform(df):
        return df.withColumn(LABEL, expr("if(id < 3, 0, raise_error('stop'))"))

    files_before = file_contents(saved)
    with pytest.raises(PySparkException, match="stop"):
        revise_working_set(
            saved,
            read_working_set(spark, saved).select(source_file()),
            failing_transform,
        )
    assert row_multiset(read_working_set(spark, saved)) == Counter(ROWS)
    assert file_contents(saved) == files_before


@pytest.mark.parametrize("layout", [["split"], []])
def test_relabel_rewrites_only_files_with_changed_labels(spark, tmp_path, layout):
    path = tmp_path / "set +1%"
    split = lit([TRAIN, POOL])[(col("id") % 2).cast("int")]
    claims = spark.range(600, numPartitions=6).selectExpr("id", "string(id) AS text")
    claims.withColumns({LABEL: lit(0), "split": split}).write.partitionBy(
        layout
    ).parquet(str(path))
    files_before = file_contents(path)
    release = claims.withColumn("y02a", col("id").isin(250, 252))
    for _ in range(2):
        run_relabel(spark, path, release)
    [replaced], [_] = (
        files_before.items() - file_contents(path).items(),
        file_contents(path).items() - files_before.items(),
    )
    assert list(file_contents(tmp_path / "set +1%.previous-0").values()) == [
        replaced[1]
    ]
    expected = [
        (n, str(n), int(n in (250, 252)), [TRAIN, POOL][n % 2]) for n in range(600)
    ]
    assert collect_sorted(spark.read.parquet(str(path))) == expected


def test_extend_pool_is_append_only_and_idempotent(spark, saved, new_release):
    files_before = file_contents(saved)
    assert [run_extend_pool(spark, saved, new_release).count() for _ in range(2)] == [
        2,
        0,
    ]
    assert row_multiset(read_working_set(spark, saved)) == Counter(
        ROWS + [(4, "a", 1, POOL)] * 2
    )
    assert files_before.items() <= file_contents(saved).items()
    run_relabel(spark, saved, new_release)
    assert read_working_set(spark, saved).count() == len(ROWS) + 2


def test_updates_and_appends_are_visible_to_plain_parquet_reader(
    spark, saved, new_release
):
    run_relabel(spark, saved, new_release)
    run_extend_pool(spark, saved, new_release)
    relabelled = [(i, text, int(i == 3), split) for i, text, _, split in ROWS]
    assert row_multiset(spark.read.parquet(str(saved))) == Counter(
        relabelled + [(4, "a", 1, POOL)] * 2
    )
    assert spark.read.parquet(str(saved / f"split={POOL}")).count() == 3


@pytest.mark.parametrize("n_moves", [0, 1, 4])
def test_failure_between_renames_causes_no_data_loss(
    spark, saved, new_release, monkeypatch, n_moves
):
    original_move_to = Location.move_to
    remaining_moves = iter(range(n_moves))

    def move_or_fail(source, target):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_fail)
        run_relabel(spark, saved, new_release)
    relabelled = Counter((i, text, int(i == 3), split) for i, text, _, split in ROWS)
    assert (
        row_multiset(read_working_set(spark, saved))
        == row_multiset(spark.read.parquet(str(saved)))
        == relabelled
    )


def test_extend_pool_preserves_unpartitioned_layout(
    spark, working, new_release, tmp_path
):
    working.write.parquet(str(tmp_path / "flat"))
    run_extend_pool(spark, tmp_path / "flat", new_release)
    assert row_multiset(spark.read.parquet(str(tmp_path / "flat"))) == Counter(
        ROWS + [(4, "a", 1, POOL)] * 2
    )


def test_rows_with_duplicate_ids_stay_distinct_without_key(spark, tmp_path):
    rows = [([None, 1, 2][n % 3], f"claim {n % 150}", n % 2) for n in range(200)]
    corpus = spark.createDataFrame(rows, "id long, text string, y02a int")
    settings = PrepareSettings(key=())
    prepared_rows = row_multiset(run_prepare(corpus, tmp_path / "first", settings))
    assert Counter(row[:3] for row in prepared_rows.elements()) == Counter(rows)
    assert len({(row[0], row[-1]) for row in prepared_rows}) == 9
    assert (
        row_multiset(run_prepare(corpus.repartition(5), tmp_path / "second", settings))
        == prepared_rows
    )
