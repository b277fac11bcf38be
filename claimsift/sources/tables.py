"""Helpers for reading and writing plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, replace, url_decode
from pyspark.sql.types import StructType

from claimsift.runtime.locations import Location, PathLike

_SPARK_OUTPUT_GLOB = "{_*,part-*,?*=*,.*.crc,.*.draft,.spark-staging*}"


def table_path(tables_dir: PathLike, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: PathLike, name: str) -> DataFrame:
    """Read the table stored at ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def source_file() -> Column:
    """Return the full path of each row's source file, URL-decoded for use with readers and ``Location``."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def read_or_empty(spark: SparkSession, path: PathLike, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    table = Location(spark, path)
    if not table.exists() or (table.is_folder() and not table.count()):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(str(path))


def overwrite_writer(df: DataFrame, path: PathLike) -> DataFrameWriter:
    """Return a writer that overwrites all existing output at ``path``, including partitions absent from ``df``.

    Raises if ``path`` contains anything other than Spark output, so a mistyped path cannot delete unrelated files.
    """
    target = Location(df.sparkSession, path)
    if target.exists() and (
        not target.is_folder() or target.count() > target.count(_SPARK_OUTPUT_GLOB)
    ):
        raise FileExistsError(
            f"{path} is not a folder of earlier output, so it is not replaced"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(
    df: DataFrame, path: PathLike, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting existing output, and return a DataFrame that reads it back."""
    spark = df.sparkSession
    overwrite_writer(df, path).partitionBy(*partition_by).parquet(str(path))
    if partition_by and not Location(spark, path).count("*=*"):
        # An empty partitioned write produces no data files, so add one that readers can infer the schema from.
        empty_table(spark, df.schema).write.mode("append").parquet(str(path))
    return spark.read.schema(df.schema).parquet(str(path)).to(df.schema.toNullable())
