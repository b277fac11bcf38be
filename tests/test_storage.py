import os
from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5

from claimsift.operators.copies import last_per_key
from claimsift.runtime.locations import Location
from claimsift.runtime.session import session_settings
from claimsift.runtime.workspace import (
    CHECKPOINT_SETTING,
    cached,
    create_scratch_folder,
    get_shared_folder,
)
from claimsift.sources.batches import iter_pending_batches, iter_batches
from claimsift.sources.snapshots import file_snapshot
from claimsift.sources.tables import write_table
from claimsift.sources.versioned import KeyedTable, VersionedTable
from tests.helpers import metric_values, collect_sorted


def ids(df):
    return sorted(row.id for row in df.collect())


def test_scratch_folders_are_created_in_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs), session_settings(
        spark, {CHECKPOINT_SETTING: str(tmp_path)}
    ):
        folders = {str(create_scratch_folder(spark, "work")) for _ in range(2)}
    assert folders == {str(path) for path in tmp_path.iterdir()} and len(folders) == 2


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(fake_spark)


def test_nested_cached_blocks_unpersist_only_on_outer_exit(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_large_directory_listing_makes_few_py4j_calls(spark, tmp_path, monkeypatch):
    names = [f"queue_id={n:04d}" for n in range(2_000)]
    for name in [*names, "other"]:
        (tmp_path / name).mkdir()
    folder = Location(spark, tmp_path)
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda cmd, **kwargs: calls.append(cmd) or send(cmd, **kwargs),
    )
    assert (folder.count(), folder.names("*=*")) == (2_001, names)
    assert (folder.first("o*"), folder.first("x*")) == ("other", None)
    assert sum(cmd.startswith("c\n") for cmd in calls) < 50


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), path)
    assert (tmp_path / "thesis.txt").read_text() == "mine"


def test_versioned_writes_are_idempotent(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    assert table.read() is None
    for version in (0, 1, 1):
        assert ids(table.append(spark.range(version, version + 1), version)) == [
            version
        ]
    assert ids(table.read()) == [0, 1]
    for _ in range(2):
        table.replace(table.read(before=2).select((col("id") + 10).alias("id")), 2)
    assert ids(VersionedTable(spark, tmp_path).read()) == [10, 11]


def test_table_instance_expires_only_its_own_old_versions(spark, tmp_path):
    VersionedTable(spark, tmp_path).replace(spark.range(1))
    table = VersionedTable(spark, tmp_path)
    for size in range(2, 6):
        table.replace(spark.range(size))
    assert table.numbers() == [0, 3, 4]
    assert sum(path.is_dir() for path in tmp_path.iterdir()) == 3


def test_keyed_table_compacts_only_when_size_doubles(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, partial(last_per_key, key="id", order=["step"]))
    compaction_markers = set()
    for step in range(10):
        batch = spark.range(900 * step, 900 * step + 1_000, numPartitions=1)
        table.merge(
            batch.withColumns(
                {"step": lit(step), "filler": md5(col("id").cast("string"))}
            )
        )
        compaction_markers |= set(tmp_path.glob("*-whole-*.done"))
    assert len(compaction_markers) == 2
    assert collect_sorted(table.read().select("id", "step")) == [
        (n, min(n // 900, 9)) for n in range(9_100)
    ]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, lambda df: df.distinct())
    table.merge(spark.range(3))
    with pytest.raises(PySparkException, match="stop"):
        table.merge(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    assert ids(table.read()) == [0, 1, 2]
    table.merge(spark.range(2, 4))
    assert ids(table.read()) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("n_rows", "rows_per_wave", "n_waves"), [(0, 10, 0), (10, 10, 1), (95, 20, 5)]
)
def test_batches_contain_each_row_exactly_once(spark, n_rows, rows_per_wave, n_waves):
    batches = [
        ids(batch)
        for batch in iter_batches(spark.range(n_rows, numPartitions=3), rows_per_wave)
    ]
    assert len(batches) == n_waves
    assert sorted(row_id for batch in batches for row_id in batch) == list(
        range(n_rows)
    )


def test_pending_batches_prune_files_and_do_not_stage_text_column(spark, tmp_path):
    df = spark.range(1_200, numPartitions=12).selectExpr(
        "nullif(id % 1100, 7) AS id", "string(id % 1100) AS text"
    )
    table = write_table(df, tmp_path / "my corpus")
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs), session_settings(
        spark, {CHECKPOINT_SETTING: str(tmp_path / "shared")}
    ):
        batches = list(iter_pending_batches(table, spark.range(50, 150), "id", 300))
    assert [
        max(metric_values(batch, r"Scan parquet.*\btext#", "numFiles"))
        for batch in batches
    ] == [4, 3, 3, 1]
    assert [batch.count() for batch in batches] == [300, 300, 300, 100]
    assert sorted(int(row.text) for batch in batches for row in batch.collect()) == [
        *range(50),
        *range(150, 1_100),
    ]
    assert not any(
        "text" in pq.read_schema(path).names
        for path in (tmp_path / "shared").rglob("*.parquet")
    )


def test_snapshot_changes_when_any_data_file_changes(spark, tmp_path):
    snapshots = [file_snapshot(spark, [tmp_path])]
    for name, text, modified_at in [
        ("a", "one", 1),
        ("a", "two", 2),
        ("a", "three", 2),
        ("deep/b", "one", 1),
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (modified_at, modified_at))
        snapshots.append(file_snapshot(spark, [tmp_path]))
    (tmp_path / "_SUCCESS").write_text("hidden")
    assert (
        len(set(snapshots)) == 5 and file_snapshot(spark, [tmp_path]) == snapshots[-1]
    )
