"""Tests for the single-file evaluation log: unsupported appends and concurrent writers. All records are synthetic."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from claimsift.plans.human_review import run_retrain
from claimsift.runtime.locations import Location
from claimsift.sources.run_log import read_metrics_log, create_log_file
from claimsift.sources.tables import read_table
from tests.helpers import row_multiset


@pytest.fixture
def store_without_appends(spark, tmp_path):
    """Return a ViewFS URI for the temp directory that rejects appends, as object stores do."""
    mount_table = uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./bucket", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/bucket"


def test_retrain_updates_log_on_filesystem_without_append_support(
    spark, awkward_tables, store_without_appends, tmp_path
):
    history, working_set, vectors = (
        read_table(spark, awkward_tables, name)
        for name in ("evaluation_log", "working_claims", "claim_vectors")
    )
    log = Location(spark, f"{store_without_appends}/log.csv")
    create_log_file(history, log)
    with pytest.raises((Py4JJavaError, PySparkException), match="(?i)not supported"):
        log._fs.append(log._path)
    run_retrain(
        working_set,
        vectors,
        spark.sql("SELECT 102L AS id, 1 AS human_label"),
        log,
        tmp_path / "queue",
        "second",
    )
    [new_record] = (
        row_multiset(read_metrics_log(spark, log)) - row_multiset(history)
    ).elements()
    assert (
        new_record[1] == "second"
        and read_metrics_log(spark, log).count() == history.count() + 1
    )
    assert [path.name for path in tmp_path.glob("log*")] == ["log.csv"]


def test_concurrent_writers_do_not_lose_updates(spark, tmp_path):
    def append_line(number):
        def append_with_delay(text):
            time.sleep(0.01)
            return f"{text}{number}\n"

        Location(spark, tmp_path / "log.csv").change_note(append_with_delay)

    (tmp_path / "log.csv").touch()
    with ThreadPoolExecutor(6) as executor:
        list(executor.map(append_line, range(30)))
    assert sorted(map(int, (tmp_path / "log.csv").read_text().split())) == list(
        range(30)
    )


def test_update_skips_stale_lock_and_preserves_concurrent_edit(spark, tmp_path):
    path = tmp_path / "log.csv"
    stale_lock = tmp_path / "log.csv.lock-0"
    path.write_text("first\n")
    stale_lock.touch()
    os.utime(stale_lock, (1, 1))

    def append_with_concurrent_edit(text):
        path.write_text("first\nedited\n")
        return f"{text}mine\n"

    Location(spark, path).change_note(append_with_concurrent_edit)
    assert path.read_text() == "first\nedited\nmine\n"
    assert sorted(tmp_path.iterdir()) == [path, stale_lock]
