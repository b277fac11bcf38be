"""Detect whether input files have changed since a previous run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from claimsift.runtime.locations import PathLike


def file_snapshot(spark: SparkSession, paths: Sequence[PathLike]) -> str:
    """Return a fingerprint that changes if a data file at or below ``paths`` is added, removed, renamed or rewritten.

    It is computed from file paths, sizes and modification times. No file is opened, and hidden files are ignored.
    """
    files = spark.read.load(
        [str(path) for path in paths], "binaryFile", recursiveFileLookup=True
    ).select("_metadata.*")
    metadata_hash = xxhash64("file_path", "file_size", "file_modification_time")
    n_files, n_bytes, checksum = (
        files.agg(count("*"), F.sum("file_size"), bit_xor(metadata_hash))
        .fillna(0)
        .first()
    )
    return f"{n_files} files of {n_bytes} bytes ({checksum % 2**64:016x})"
