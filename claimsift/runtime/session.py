"""Spark session creation, configuration lookups and temporary overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Long-running streams would otherwise keep every batch's checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The application runs many short jobs, and these three settings reduce per-job startup overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def start_session(
    app_name: str = "claimsift",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start or reuse a session. Unspecified settings come from ``spark-submit`` and the cluster defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_APPLICATION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is too small for Spark to split across all cores; otherwise return it unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(cores) if n_bytes < cores * _MIN_SPLIT_BYTES else df


def bucket_bits(spark: SparkSession) -> int:
    """Return log2 of the bucket count, targeting 16 buckets per shuffle partition to limit skew, capped at 65,536."""
    return min((16 * shuffle_partitions(spark) - 1).bit_length(), 16)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not already set in the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
