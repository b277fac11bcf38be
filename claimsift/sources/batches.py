"""Incremental processing of stored tables, in batches or as a stream."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, struct

from claimsift.operators.joins import restrict_rows, deduplicate_wide_table
from claimsift.operators.ordering import with_row_number
from claimsift.runtime.locations import Location, PathLike
from claimsift.runtime.workspace import create_scratch_folder, stored
from claimsift.sources.tables import write_table

_DATA_FILE_GLOB = "*.parquet"


def iter_batches(
    df: DataFrame, batch_size: float = math.inf, min_waves: int = 1
) -> Iterator[DataFrame]:
    """Split ``df`` into batches of about ``batch_size`` rows, with each row in exactly one batch.

    A Spark write is all or nothing, so long, expensive jobs save after each batch. If there are multiple batches, ``df``
    is materialized first, so no batch recomputes it or sees the writes of earlier batches.
    """
    n_rows = df.count()
    n_batches = min(n_rows, max(min_waves, math.ceil(n_rows / batch_size)))
    if n_batches == 1:
        yield df
    elif n_batches > 1:
        folder = _stage(df, n_rows, n_batches)
        root = str(folder)
        files = [f"{root}/{name}" for name in folder.names(_DATA_FILE_GLOB)]
        for batch_index in range(min(n_batches, len(files))):
            yield df.sparkSession.read.schema(df.schema).parquet(
                *files[batch_index::n_batches]
            )


def iter_pending_batches(
    df: DataFrame, processed_df: DataFrame, key: str, batch_size: int
) -> Iterator[DataFrame]:
    """Yield one row of ``df`` per key not in ``processed_df``, in batches of ``batch_size``. The last may be smaller.

    Unlike ``iter_batches``, this materializes only the keys. They are numbered in file order, so each batch scans only
    a range of files. A DataFrame that is not read directly from files is recomputed for each batch.
    """
    # Wrap the key in a struct to make joins on it null-safe.
    keyed_df = df.withColumns({"_key": struct(key), "_file": _file_path_column(df)})
    key_files = keyed_df.groupBy("_key").agg(F.min("_file").alias("_file"))
    pending_keys = stored(
        key_files.join(
            processed_df.select(key), col("_key")[key] == col(key), "left_anti"
        )
    )
    ranked_keys = with_row_number(pending_keys, [], ["_file", "_key"], "rank")
    batched_keys = ranked_keys.select(
        "_key", "_file", floor((col("rank") - 1) / batch_size).alias("wave")
    )
    manifest = write_table(
        batched_keys, create_scratch_folder(df.sparkSession, "waves"), ["wave"]
    )
    file_ranges = manifest.groupBy("wave").agg(
        F.min("_file"), F.max("_file"), count("*")
    )
    for batch_index, first_file, last_file, n_keys in sorted(file_ranges.collect()):
        pruned_df = keyed_df.where(col("_file").between(first_file, last_file))
        batch_df = restrict_rows(
            pruned_df, manifest.where(col("wave") == batch_index), "_key", n_keys
        )
        yield deduplicate_wide_table(batch_df.drop("_key", "_file"), key)[0]


def replay_as_stream(
    spark: SparkSession,
    path: PathLike,
    columns: Sequence[str] = ("*",),
    n_batches: int = 3,
) -> DataFrame:
    """Read a Parquet table as a stream with an explicit schema, in about ``n_batches`` micro-batches.

    Used to run streaming jobs over historical data. A table with too few files is first staged as more files.
    """
    df = spark.read.parquet(str(path)).select(*columns)
    folder = Location(spark, path)
    n_files = folder.count(_DATA_FILE_GLOB)
    if n_files < n_batches:
        folder = _stage(df, df.count(), n_batches)
        n_files = folder.count(_DATA_FILE_GLOB)
    files_per_batch = max(math.ceil(n_files / (n_batches + 1)), n_files // n_batches, 1)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(folder))
    )


def _file_path_column(df: DataFrame) -> Column:
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return lit("")
    return col("_metadata.file_path")


def _stage(df: DataFrame, n_rows: int, n_files: int) -> Location:
    folder = create_scratch_folder(df.sparkSession, "batches") / "rows"
    df.write.option("maxRecordsPerFile", math.ceil(n_rows / n_files)).parquet(
        str(folder)
    )
    return folder
