"""Storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimsift.runtime.locations import Location, OwnedFolder
from claimsift.runtime.session import session_settings, filter_unset_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Eagerly materializes a DataFrame and returns the stored copy.
type Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured in ``spark.checkpoint.dir``.

    If none is set, local mode falls back to a temporary folder. On a cluster this raises, as executors could not access it.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = OwnedFolder(
        Location(spark, Path(tempfile.gettempdir()).as_uri()), "claimsift"
    )
    folder.remove_at_exit()
    context.setCheckpointDir(str(folder))
    return str(folder)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty folder on shared storage. It is kept until application exit, so lazy DataFrames can read it."""
    folder = OwnedFolder(Location(spark, get_shared_folder(spark)), prefix)
    folder.remove_at_exit()
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and return the checkpointed DataFrame."""
    context = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet for compression, footer-based counts and column pruning."""
    return _materialize(create_scratch_folder(df.sparkSession, "table"), df)


def observe_aggregates(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Callable[[], list]]:
    """Return the observed ``df`` and a function that fetches the aggregates after it is written, with no extra job."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"value{index}") for index, aggregate in enumerate(aggregates)
    ]
    return df.observe(observation, *metrics), lambda: [
        observation.get[f"value{index}"] for index in range(len(metrics))
    ]


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` for a job's intermediate results. Its tables are deleted when the block exits."""
    folder = OwnedFolder(Location(spark, get_shared_folder(spark)), "interim")
    try:
        yield lambda df: _materialize(OwnedFolder(folder, "table"), df)
    finally:
        folder.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed from its lineage."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files without waiting for garbage collection, as they are not reused once a result is written."""
    return session_settings(
        spark, filter_unset_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)
    )


def _materialize(folder: Location, df: DataFrame) -> DataFrame:
    spark, path = df.sparkSession, f"{folder}/rows"
    with shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
