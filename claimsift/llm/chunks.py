"""Utilities for processing Arrow columns in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsift.runtime.session import session_settings, filter_unset_settings

CHUNK_SIZE = 2**21


def chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Return slices over a string or list array, each covering at most ``size`` bytes or elements plus one value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_numbers = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
    starts = np.flatnonzero(np.diff(chunk_numbers, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def limit_arrow_batch_size(
    spark: SparkSession, max_bytes: int = CHUNK_SIZE
) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size so that neither the JVM nor Python buffers tens of megabytes per task."""
    return session_settings(
        spark,
        filter_unset_settings(
            spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
        ),
    )


def cache_per_worker[T](factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory`` once per Python worker and caches the result."""
    # A worker keeps its copy of a broadcast value for as long as its tasks use it.
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create():
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def map_chunks(
    values: Column,
    result_type: str,
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
    size: int = CHUNK_SIZE,
) -> Column:
    """Convert a column chunk by chunk, using a function that ``factory`` creates once per Python worker."""
    get_converter = cache_per_worker(factory)

    @arrow_udf(result_type)
    def convert_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            get_converter()(batch[chunk])
            for batch in batches
            for chunk in chunk_slices(batch, size)
        )

    return convert_chunks(values)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Requires the Spark session, so it only works on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return (
        word_lists.flatten(),
        pc.list_value_length(word_lists).fill_null(0).to_numpy(),
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
