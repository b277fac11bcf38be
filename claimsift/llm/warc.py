"""Read and write web pages as a sharded WARC archive. Output is byte-identical for the same pages and settings."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    translate,
    unhex,
)

from claimsift.functions.clock import format_utc_timestamp
from claimsift.llm.chunks import CHUNK_SIZE, arrow_schema, chunk_slices
from claimsift.llm.columns import column
from claimsift.llm.file_sets import (
    SHARD,
    SHARD_BYTES,
    StagedFile,
    ShardPlan,
    read_file_set,
    read_manifest,
    write_file_set,
)
from claimsift.llm.warc_records import (
    compress_record,
    build_warcinfo_record,
    build_page_record,
    read_captures,
)
from claimsift.operators.joins import attach_results, restrict_rows
from claimsift.runtime.locations import PathLike
from claimsift.runtime.workspace import interim_tables, stored

CAPTURE_FIELDS = (
    "page_id bigint, url string, date string, record_type string, record_id string, refers_to bigint, "
    "refers_to_record string, payload_bytes bigint, payload_digest string, payload binary"
)

_SORT_COLUMNS = ("url", "page_id", "date", "content")


@dataclass(frozen=True)
class WarcSettings:
    """Settings for writing a WARC archive.

    The writer rolls over to a new file before the compressed size would exceed ``max_file_bytes``; an oversized record
    gets its own file. Identical payloads of at least ``min_revisit_bytes`` are deduplicated. ``date`` is the default
    for missing capture timestamps. Each write task handles about ``shard_bytes`` of payloads, unless ``n_shards``
    sets the number of tasks.
    """

    max_file_bytes: int = 10**9
    min_revisit_bytes: int = 0
    compression_level: int = 3
    date: str = "1970-01-01T00:00:00Z"
    n_shards: int | None = None
    shard_bytes: int = SHARD_BYTES


DEFAULT_WARC_SETTINGS = WarcSettings()


def write_warc(
    pages: DataFrame,
    path: PathLike,
    settings: WarcSettings = DEFAULT_WARC_SETTINGS,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: str | None = None,
) -> DataFrame:
    """Write one record per row, sorted by URL and the integer ``key`` across all files, and return the manifest.

    Among rows with the same payload, the one with the largest key is a ``response`` and the rest are ``revisit``
    records. Ties go to the larger URL, then the later timestamp; rows tied on all three are all responses. Null
    payloads are treated as empty, null keys sort first, and null keys and URLs are read back as null. Empty input
    produces an archive with no files. Other columns are ignored. Duplicates are detected by digest, so payloads are
    shuffled only once.
    """
    body = coalesce(column(payload).cast("binary"), lit(b""))
    date = (
        concat(translate(format_utc_timestamp(captured_at), " ", "T"), lit("Z"))
        if captured_at
        else lit(None)
    )
    rows = pages.select(
        make_valid_utf8(column(url).cast("string")).alias("url"),
        column(key).cast("bigint").alias("page_id"),
        coalesce(date, lit(settings.date)).alias("date"),
        unhex(sha2(body, 256)).alias("content"),
        body.alias("payload"),
    )
    with interim_tables(pages.sparkSession) as store:
        metadata = store(rows.select(*_SORT_COLUMNS, length("payload").alias("size")))
        revisits = _find_revisits(
            metadata.where(col("size") >= settings.min_revisit_bytes)
        )
        plan = ShardPlan.for_rows(
            metadata,
            _SORT_COLUMNS[:2],
            col("size"),
            settings.shard_bytes,
            settings.n_shards,
        )
        # Each revisit marker row is shuffled to its page's shard, where it sorts immediately before the page.
        page_window = Window.partitionBy(SHARD, *_SORT_COLUMNS).orderBy(
            isnotnull("payload")
        )
        original = first("original").over(
            page_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        records = (
            plan.deal(rows.unionByName(revisits, allowMissingColumns=True))
            .withColumn("original", original)
            .where(isnotnull("payload"))
            .sortWithinPartitions(SHARD, *_SORT_COLUMNS)
        )
        stats_schema = "n_records bigint, first_url string, last_url string"
        return write_file_set(
            records, path, partial(_write_shard, settings), ".warc.gz", stats_schema
        )


def read_warc(
    spark: SparkSession, path: PathLike, with_payload: bool = True
) -> DataFrame:
    """Read an archive written by ``write_warc``, returning one row per capture. A digest mismatch fails the job.

    ``payload_bytes`` and ``payload_digest`` describe the full payload even for revisits, whose ``payload`` is null.
    """
    schema = arrow_schema(CAPTURE_FIELDS)

    def read_file(file: pa.NativeFile, _entry: dict) -> Iterator[pa.RecordBatch]:
        captures, n_bytes = [], 0
        for capture in read_captures(
            io.BufferedReader(pa.CompressedInputStream(file, "gzip"), 2**16)
        ):
            captures.append(capture if with_payload else capture | {"payload": None})
            n_bytes += capture["payload_bytes"] + len(capture["record_id"])
            if n_bytes >= CHUNK_SIZE:
                yield pa.RecordBatch.from_pylist(captures, schema)
                captures, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(captures, schema)

    captures = read_file_set(
        read_manifest(spark, path), path, read_file, CAPTURE_FIELDS
    )
    return captures if with_payload else captures.drop("payload")


def read_warc_pages(spark: SparkSession, path: PathLike) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for every archived page, resolving revisits to their responses."""
    captures = read_warc(spark, path, with_payload=False)
    revisits = stored(
        captures.where(isnotnull("refers_to_record")).select(
            "page_id", "url", "refers_to_record"
        )
    )
    responses = (
        read_warc(spark, path)
        .where(isnotnull("payload"))
        .withColumn("html", col("payload").cast("string"))
    )
    bodies = responses.select(col("record_id").alias("refers_to_record"), "html")
    resolved_revisits = attach_results(
        revisits,
        restrict_rows(bodies, revisits, "refers_to_record"),
        "refers_to_record",
    )
    return responses.select("page_id", "url", "html").unionByName(
        resolved_revisits.drop("refers_to_record")
    )


def _find_revisits(metadata: DataFrame) -> DataFrame:
    """Return all but the last capture of each payload, with that last capture attached as ``original``."""
    capture = struct("page_id", "url", "date")
    groups = metadata.groupBy("content").agg(
        F.max(capture).alias("original"), count("*").alias("n_rows")
    )
    duplicates = groups.where(col("n_rows") > 1).drop("n_rows")
    return (
        attach_results(metadata, duplicates, "content", "inner")
        .where(capture != col("original"))
        .drop("size")
    )


def _write_shard(
    settings: WarcSettings,
    batches: Iterator[pa.RecordBatch],
    open_file: Callable[[int], StagedFile],
) -> Iterator[dict[str, object]]:
    staged_file, file_index, stats = None, 0, {}
    for page, member in _iter_gzip_members(batches, settings.compression_level):
        if staged_file and staged_file.size + len(member) > settings.max_file_bytes:
            yield staged_file.finish(**stats)
            staged_file, file_index = None, file_index + 1
        if staged_file is None:
            staged_file = open_file(file_index)
            stats = {"n_records": 0, "first_url": page["url"]}
            warcinfo = build_warcinfo_record(
                page["date"], f"{page[SHARD]}-{file_index}-{page['content'].hex()}"
            )
            staged_file.write(compress_record(warcinfo, settings.compression_level))
        staged_file.write(member)
        stats |= {"n_records": stats["n_records"] + 1, "last_url": page["url"]}
    yield staged_file.finish(**stats)


def _iter_gzip_members(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[tuple[dict, bytes]]:
    previous, occurrence = None, 0
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["payload"])
    ):
        for page in chunk.to_pylist():
            previous, occurrence = page, occurrence + 1 if page == previous else 0
            yield page, compress_record(build_page_record(page, occurrence), level)
