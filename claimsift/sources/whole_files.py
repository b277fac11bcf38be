"""Write sorted text outputs of any size, each as a single file at a caller-specified path.

Lines are range-partitioned, sorted in parallel and written to shared storage, one part file per range. One task per
output file then concatenates its segments in chunks of a few megabytes. The file is renamed into place once complete,
so readers see either the old file or the new one, and task retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from claimsift.functions.columns import as_column
from claimsift.operators.ordering import SortKeys
from claimsift.runtime.locations import Location, OwnedFolder
from claimsift.runtime.session import shuffle_partitions
from claimsift.runtime.task_files import resolve_filesystem
from claimsift.runtime.workspace import interim_tables, get_shared_folder

_SEGMENT_SCHEMA = (
    "file string, part_no bigint, part string, offset bigint, n_bytes bigint"
)
_CHUNK_BYTES = 2**23


def write_whole_files(lines: DataFrame, order: SortKeys, header: str = "") -> None:
    """Write ``header`` and then each ``line``, including its line ending, to its ``file`` in ascending ``order``.

    ``file`` is a full URI. An existing file is overwritten, and a directory fails the job. A null line adds no content
    but still creates its file. Ties are broken deterministically by a hash of the line.
    """
    spark = lines.sparkSession
    n_tasks = shuffle_partitions(lines.sparkSession)
    sort_keys = [
        as_column(key).alias(f"key{index}")
        for index, key in enumerate([*order, xxhash64("line")])
    ]
    # A materialized row id lets range boundaries fall between duplicate lines.
    row_id = monotonically_increasing_id().alias("serial")
    parts_dir = OwnedFolder(Location(spark, get_shared_folder(spark)), "parts")
    try:
        with interim_tables(spark) as materialize:
            keyed_df = materialize(
                lines.select(
                    "file", *sort_keys, row_id, coalesce("line", lit("")).alias("line")
                )
            )
            sort_cols = keyed_df.drop("line").columns
            sorted_df = keyed_df.repartitionByRange(
                n_tasks, *sort_cols
            ).sortWithinPartitions(*sort_cols)
            encoded_df = sorted_df.select(
                "file",
                spark_partition_id().alias("part_no"),
                col("line").cast("binary"),
            )
            segments = materialize(
                encoded_df.mapInArrow(
                    partial(_write_part, parts_dir.uri()), _SEGMENT_SCHEMA
                )
            )
            segments_by_file = segments.repartition(
                n_tasks, "file"
            ).sortWithinPartitions("file", "part_no", "offset")
            materialize(
                segments_by_file.mapInArrow(
                    partial(_concatenate_segments, parts_dir.uri(), header.encode()),
                    "file string",
                )
            )
    finally:
        parts_dir.remove()


def _write_part(
    parts_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's lines to its own part file and yield the byte ranges that belong to each output file."""
    (fs, parts_dir), part_name = resolve_filesystem(parts_uri), uuid4().hex
    with fs.open_output_stream(f"{parts_dir}/{part_name}", compression=None) as stream:
        for batch in batches:
            segments = []
            for (file, part_no), rows in groupby(
                batch.to_pylist(), itemgetter("file", "part_no")
            ):
                segment = {
                    "file": file,
                    "part_no": part_no,
                    "part": part_name,
                    "offset": stream.tell(),
                }
                segments.append(
                    segment
                    | {"n_bytes": stream.write(b"".join(row["line"] for row in rows))}
                )
            yield pa.RecordBatch.from_pylist(segments)


def _concatenate_segments(
    parts_uri: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, parts_dir = resolve_filesystem(parts_uri)

    def iter_chunks(segments: Iterable[dict]) -> Iterator[bytes]:
        yield header
        for segment in segments:
            end = segment["offset"] + segment["n_bytes"]
            with fs.open_input_file(f"{parts_dir}/{segment['part']}") as part_file:
                for start in range(segment["offset"], end, _CHUNK_BYTES):
                    yield part_file.read_at(min(_CHUNK_BYTES, end - start), start)

    for file, segments in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
    ):
        _publish(file, iter_chunks(segments))
        yield pa.record_batch({"file": [file]})


def _publish(uri: str, chunks: Iterable[bytes]) -> None:
    fs, path = resolve_filesystem(uri)
    if fs.get_file_info(path).type == FileType.Directory:
        raise FileExistsError(f"{uri} is a folder, so it is not replaced by a file")
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir or "/")
    temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
    stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
        fs.move(temp_path, path)
    except BaseException:
        fs.delete_file(temp_path)
        raise
