"""Sorted binary file sets, written by executors and committed atomically.

1. Rows are range-partitioned by sort key into shards, and each shard is sorted by one task.
2. Each task attempt writes to unique staging files, so failed or retried attempts cannot interfere with each other.
3. Spark keeps the file list from one attempt per task. A second job moves those files to their final names.
4. The list is saved as the manifest, and a commit marker pointing to it is written last. Readers use only the manifest.

Final file names end in a content digest, so an interrupted write can be retried in the same folder.
Executors access the files through Arrow filesystems: mounted folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimsift.llm.chunks import arrow_schema
from claimsift.operators.ordering import (
    MAX_RANGE_BUCKETS,
    RANGE_BUCKET,
    make_range_bucketizer,
    make_weighted_bucketizer,
)
from claimsift.runtime.locations import Location, OwnedFolder, PathLike
from claimsift.runtime.task_files import resolve_filesystem
from claimsift.runtime.workspace import interim_tables, observe_aggregates

SHARD = "shard"
COMMIT_MARKER = "_COMMITTED"
SHARD_BYTES = 2**25

# Fixed per-row overhead, so that empty rows also count toward the shard size.
_ROW_BYTES = 64
_MANIFEST_SCHEMA = "file string, shard int, file_no int, n_bytes bigint, sha256 string"


class StagedFile:
    """A file that is being written under a temporary name."""

    def __init__(self, folder: str, shard: int, file_no: int, suffix: str) -> None:
        self._entry = {
            "draft": f"{uuid4().hex}.open",
            "shard": shard,
            "file_no": file_no,
        }
        self._stem = f"part-{shard:05d}-{file_no:05d}"
        self._suffix = suffix
        fs, path = resolve_filesystem(folder)
        self._stream = fs.open_output_stream(
            f"{path}/{self._entry['draft']}", compression=None, buffer_size=2**20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def finish(self, **metadata: object) -> dict[str, object]:
        """Close the file and return its manifest entry, including any extra ``metadata``."""
        self._stream.close()
        digest = self._digest.hexdigest()
        name = f"{self._stem}-{digest[:16]}{self._suffix}"
        return (
            self._entry
            | {"file": name, "n_bytes": self.size, "sha256": digest}
            | metadata
        )


@dataclass(frozen=True)
class ShardPlan:
    """A range partitioning on a sort key. Boundaries depend only on the data, not on the cluster or row order."""

    n_shards: int
    slicer: Callable[[DataFrame], DataFrame]

    @classmethod
    def for_rows(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        n_bytes: Column,
        shard_bytes: int,
        n_shards: int | None = None,
    ) -> ShardPlan:
        """Plan shards of at most ``shard_bytes``, excluding each shard's first key.

        Shards are made larger if more than 65,536 would be needed. If ``n_shards`` is given, plan that many shards
        instead, each with a similar number of keys.
        """
        if n_shards is not None:
            return cls(n_shards, make_range_bucketizer(df, keys, n_shards))
        if shard_bytes < 1:
            raise ValueError(f"a shard cannot have {shard_bytes} bytes")
        weight = F.sum(n_bytes.cast("bigint") + _ROW_BYTES).alias("weight")
        with interim_tables(df.sparkSession) as store:
            observed_df, get_totals = observe_aggregates(
                df.groupBy(*keys).agg(weight), F.sum("weight")
            )
            weights_df = store(observed_df)
            total_bytes = get_totals()[0] or 1
            per_shard = max(shard_bytes, -(-total_bytes // MAX_RANGE_BUCKETS))
            return cls(
                -(-total_bytes // per_shard),
                make_weighted_bucketizer(weights_df, keys, col("weight"), per_shard),
            )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the ``shard`` column and repartition to one partition per shard."""
        return (
            df.transform(self.slicer)
            .withColumnRenamed(RANGE_BUCKET, SHARD)
            .repartitionById(self.n_shards, SHARD)
        )


def write_file_set(
    df: DataFrame,
    path: PathLike,
    write_shard: Callable[
        [Iterator[pa.RecordBatch], Callable[[int], StagedFile]],
        Iterator[dict[str, object]],
    ],
    suffix: str,
    metadata_schema: str,
) -> DataFrame:
    """Write the sharded, sorted ``df`` to a folder with no committed file set, and return the manifest.

    ``write_shard`` receives a shard's batches and a function that opens its n-th file. It yields the entries returned
    by ``StagedFile.finish``, including the fields declared in ``metadata_schema``.
    """
    spark = df.sparkSession
    target = Location(spark, path)
    if (target / COMMIT_MARKER).exists():
        raise FileExistsError(f"{path} already holds a finished set of files")
    staging_dir = OwnedFolder(target, "_drafts")
    staging_uri = staging_dir.uri()
    target_uri = target.uri()
    schema = f"draft string, {_MANIFEST_SCHEMA}, {metadata_schema}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            shard = first[SHARD][0].as_py()
            entries = write_shard(
                chain([first], batches),
                lambda file_no: StagedFile(staging_uri, shard, file_no, suffix),
            )
            yield pa.RecordBatch.from_pylist(list(entries), entry_schema)

    def publish_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, source), (_, destination) = resolve_filesystem(
            staging_uri
        ), resolve_filesystem(target_uri)
        for batch in batches:
            for entry in batch.to_pylist():
                if (
                    fs.get_file_info(f"{destination}/{entry['file']}").type
                    == FileType.NotFound
                ):
                    fs.move(
                        f"{source}/{entry['draft']}", f"{destination}/{entry['file']}"
                    )
            yield batch

    entry_schema = arrow_schema(schema)
    try:
        with interim_tables(spark) as store:
            published_df = store(df.mapInArrow(write_partition, schema)).mapInArrow(
                publish_files, schema
            )
            manifest_dir = OwnedFolder(target, "manifest")
            published_df.drop("draft").write.mode("append").parquet(str(manifest_dir))
    finally:
        staging_dir.remove()
    (target / COMMIT_MARKER).write_note(manifest_dir.name)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: PathLike) -> DataFrame:
    """Return one row per file of a committed set. File names sort in the same order as ``shard`` and ``file_no``."""
    marker = Location(spark, path) / COMMIT_MARKER
    if not marker.exists():
        raise FileNotFoundError(f"{path} holds no finished set of files")
    return spark.read.parquet(f"{path}/{marker.read_note()}")


def read_file_set(
    manifest: DataFrame,
    path: PathLike,
    read_file: Callable[[pa.NativeFile, dict[str, object]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Decode each file in ``manifest`` with ``read_file``, using one task per shard.

    If a file's size or SHA-256 does not match the manifest, the job fails before that file is decoded.
    """
    folder_uri = Location(manifest.sparkSession, path).uri()
    n_shards = 1 + (manifest.agg(F.max(SHARD)).first()[0] or 0)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                _verify_file_integrity(file, entry)
                yield from read_file(file, entry)

    return (
        manifest.repartitionById(n_shards, SHARD)
        .sortWithinPartitions("file_no")
        .mapInArrow(read_partition, schema)
    )


def _verify_file_integrity(file: pa.NativeFile, entry: dict[str, object]) -> None:
    if file.size() != entry["n_bytes"]:
        raise OSError(
            f"{entry['file']} has {file.size()} bytes instead of {entry['n_bytes']}"
        )
    if hashlib.file_digest(file, "sha256").hexdigest() != entry["sha256"]:
        raise OSError(
            f"{entry['file']} is damaged, as its SHA-256 is not that in the manifest"
        )
    file.seek(0)
