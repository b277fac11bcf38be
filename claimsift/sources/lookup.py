"""A static table laid out for repeated point lookups from streaming micro-batches."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from claimsift.operators.copies import row_hash
from claimsift.operators.joins import deduplicate_wide_table
from claimsift.runtime.locations import Location, PathLike
from claimsift.runtime.session import shuffle_partitions
from claimsift.runtime.task_files import resolve_filesystem
from claimsift.sources.tables import overwrite_writer

ROWS_PER_PART = 2**16
ROWS_PER_GROUP = 64

_GROUPS_AT_ONCE = 128
_PART = "lookup_part"


class KeyLookup:
    """Stores ``table`` at ``path``, deduplicated by key, as sorted Parquet partitions with very small row groups.

    A key's hash determines its partition, and the footer statistics locate its row group. A lookup therefore reads at
    most one footer and ``ROWS_PER_GROUP`` rows regardless of table size; ``rows_read`` counts those rows. The table is
    shuffled once. If ``path`` already holds the same data, e.g. after a restart, the table is only scanned to check.
    """

    def __init__(self, table: DataFrame, key: str, path: PathLike) -> None:
        spark = table.sparkSession
        self._key = key
        self._schema = table.schema.toNullable()
        self._folder = Location(spark, path)
        self.rows_read = spark.sparkContext.accumulator(0)

        n_rows, checksum = table.agg(
            count("*"), F.sum(row_hash(table).cast("decimal(38, 0)"))
        ).first()
        fingerprint = f"{key} of {self._schema.simpleString()}: {n_rows}, {checksum}"
        layout_file = self._folder / "_layout"
        layout = json.loads(layout_file.read_note()) if layout_file.exists() else {}
        if layout.get("content") == fingerprint:
            self._n_parts = layout["n_parts"]
        else:
            self._n_parts = max(shuffle_partitions(spark), -(-n_rows // ROWS_PER_PART))
            self._write(table)
            layout_file.write_note(
                json.dumps({"content": fingerprint, "n_parts": self._n_parts})
            )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return one row for each distinct key in ``keys_df`` that exists in the table. Only the keys are shuffled."""
        keys = (
            keys_df.select(col(self._key).try_cast(self._schema[self._key].dataType))
            .dropna()
            .distinct()
        )
        look_up = partial(
            _look_up,
            self._folder.uri(),
            self._key,
            to_arrow_schema(self._schema),
            self.rows_read,
        )
        return self._by_part(keys).mapInArrow(look_up, self._schema)

    def _write(self, table: DataFrame) -> None:
        options = {
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            "parquet.enable.dictionary": False,
            # Min/max statistics on text columns for every row group would bloat the footers.
            "parquet.column.statistics.enabled": False,
            f"parquet.column.statistics.enabled#{self._key}": True,
        }
        deduplicated_df, _ = deduplicate_wide_table(
            table.dropna(subset=self._key), self._key
        )
        overwrite_writer(self._by_part(deduplicated_df), self._folder).partitionBy(
            _PART
        ).options(**options).parquet(str(self._folder))

    def _by_part(self, rows: DataFrame) -> DataFrame:
        partition_id = pmod(xxhash64(self._key), lit(self._n_parts)).cast("int")
        n_tasks = min(self._n_parts, shuffle_partitions(rows.sparkSession))
        return (
            rows.withColumn(_PART, partition_id)
            .repartitionById(n_tasks, _PART)
            .sortWithinPartitions(_PART, self._key)
        )


class _SortedFile:
    """An open Parquet file that is sorted by ``key``."""

    def __init__(self, source: pa.NativeFile, key: str) -> None:
        self._file = pq.ParquetFile(source)
        footer = self._file.metadata
        key_index = [
            footer.schema.column(index).path for index in range(footer.num_columns)
        ].index(key)
        key_stats = [
            footer.row_group(group).column(key_index).statistics
            for group in range(footer.num_row_groups)
        ]
        # Parquet omits min/max statistics for keys that are several kilobytes long.
        has_min_max = all(
            stats is not None and stats.has_min_max for stats in key_stats
        )
        self._greatest = (
            np.array([stats.max for stats in key_stats], object)
            if has_min_max
            else None
        )

    def around(self, keys: pa.Array) -> Iterator[pa.Table]:
        """Yield the row groups that may contain any of ``keys``, in batches."""
        row_groups = np.arange(self._file.num_row_groups)
        if self._greatest is not None:
            row_groups = np.intersect1d(
                row_groups,
                self._greatest.searchsorted(np.array(keys.to_pylist(), object)),
            )
        for group_batch in batched(row_groups.tolist(), _GROUPS_AT_ONCE):
            yield self._file.read_row_groups(group_batch, use_threads=False)


def _look_up(
    uri: str,
    key: str,
    schema: pa.Schema,
    rows_read: Accumulator,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, table_dir = resolve_filesystem(uri)

    @lru_cache(1)
    def open_partition(partition_id: int) -> list[_SortedFile]:
        file_infos = fs.get_file_info(
            FileSelector(f"{table_dir}/{_PART}={partition_id}", allow_not_found=True)
        )
        return [
            _SortedFile(fs.open_input_file(info.path), key)
            for info in file_infos
            if info.extension == "parquet"
        ]

    for batch in batches:
        for partition_id in batch[_PART].unique():
            keys = batch[key].filter(pc.equal(batch[_PART], partition_id))
            for rows in (
                rows
                for file in open_partition(partition_id.as_py())
                for rows in file.around(keys)
            ):
                rows_read.add(len(rows))
                yield from rows.filter(pc.is_in(rows[key], keys)).cast(
                    schema
                ).to_batches()
