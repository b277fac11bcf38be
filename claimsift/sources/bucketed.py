"""Storage for a wide table bucketed by its join key, so joins never shuffle it regardless of the number of keys."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimsift.functions.columns import quoted
from claimsift.operators.copies import (
    COPY_NO,
    N_COPIES,
    deduplicate_with_counts,
    expand_copies,
)
from claimsift.runtime.locations import Location, PathLike
from claimsift.runtime.session import shuffle_partitions
from claimsift.sources.tables import overwrite_writer

_LAYOUT_FILE = "_buckets"


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table. ``folded`` holds deduplicated rows with ``n_copies`` counts, so duplicates cannot skew a bucket."""

    folded: DataFrame
    key: str
    n_buckets: int
    most_copies: int

    def rows(self) -> DataFrame:
        """Return all rows, including duplicates."""
        return expand_copies(self.folded, self.most_copies).drop(COPY_NO)

    def where(self, condition: Column) -> BucketedTable:
        return replace(self, folded=self.folded.where(condition))

    def excluding(self, excluded_df: DataFrame) -> BucketedTable:
        """Anti-join the table with ``excluded_df`` on the key, shuffling only the excluded keys."""
        # Match the key type, since an implicit cast in the join would lose the bucket partitioning.
        keys = excluded_df.select(
            col(quoted(self.key)).try_cast(self.folded.schema[self.key].dataType)
        ).distinct()
        # If the keys had more partitions than there are buckets, Spark would shuffle the table instead.
        copartitioned_keys = keys.repartition(self.n_buckets, quoted(self.key))
        return replace(
            self,
            folded=self.folded.join(copartitioned_keys, self.key, "left_anti").to(
                self.folded.schema
            ),
        )


def write_bucketed(
    df: DataFrame, path: PathLike, key: str = "id", n_buckets: int | None = None
) -> BucketedTable:
    """Overwrite ``path`` with ``df`` in ``n_buckets`` files, defaulting to the number of shuffle partitions.

    Rows with the same ``key`` must be exact duplicates, or the job fails. The bucket layout is saved in a sidecar file,
    so no persistent metastore is needed.
    """
    spark = df.sparkSession
    n_buckets = n_buckets or shuffle_partitions(spark)
    deduped_df = deduplicate_with_counts(df, key, verify=True).repartition(
        n_buckets, quoted(key)
    )
    folder = Location(spark, path)
    with _temporary_table_name(spark) as name:
        overwrite_writer(deduped_df, path).bucketBy(n_buckets, key).sortBy(
            key
        ).saveAsTable(name, "parquet", path=folder.uri())
    max_copies = (
        spark.read.schema(deduped_df.schema)
        .parquet(str(path))
        .agg(F.max(N_COPIES))
        .first()[0]
        or 0
    )
    schema_ddl = deduped_df.schema.toNullable().toDDL()
    layout = {
        "columns": schema_ddl,
        "key": key,
        "n_buckets": n_buckets,
        "most_copies": max_copies,
    }
    (folder / _LAYOUT_FILE).write_note(json.dumps(layout))
    return read_bucketed(spark, path)


def is_bucketed(spark: SparkSession, path: PathLike) -> bool:
    return (
        Location(spark, path).is_folder()
        and (Location(spark, path) / _LAYOUT_FILE).exists()
    )


def read_bucketed(spark: SparkSession, path: PathLike) -> BucketedTable:
    folder = Location(spark, path)
    layout = json.loads((folder / _LAYOUT_FILE).read_note())
    key = quoted(layout["key"])
    location = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({layout['columns']}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout['n_buckets']:d} BUCKETS LOCATION '{location}'"
        )
        return BucketedTable(
            spark.table(name), layout["key"], layout["n_buckets"], layout["most_copies"]
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it leaves the files intact.
    """
    name = f"bucketed_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
