"""Compute the document frequency of each text's shingles without broadcasting or collecting to a single node.

One row per shingle would be many times the size of the corpus, so counts are shuffled as packed arrays:

1. Shingle sets are partitioned into buckets (the ``bundle`` column). Each computes partial counts per hash range.
2. Each hash range sums its partial counts and returns the totals greater than one to the contributing buckets.
3. Each bucket is cogrouped with its totals and looks up its shingles.

The number of buckets and ranges scales with the shingle count, so task size and count accuracy stay constant as the
corpus grows. Even a shingle present in every text is sent to its hash range only once per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from claimsift.llm.chunks import arrow_schema, lengths_to_offsets, python_values
from claimsift.llm.shingles import iter_shingled_batches

SHINGLES_PER_PARTITION = 2**20

_MIN_PARTITION_BITS = 5
_TAIL_BITS = 32
_COUNTS_SCHEMA = "bundle bigint, hash_range bigint, tails binary, counts binary"


class SharedShingles(NamedTuple):
    """The shingles in a bucket of texts that occur more than once in the corpus.

    ``handles`` and ``sizes`` have one entry per text. The other fields have one per shared shingle, sorted by
    ``owners`` (the text index) and then by ``keys``. A key is a hash prefix: the hash range plus 32 more bits. At most
    about one shingle in 4,000 has a key collision, in which case both shingles report the sum of their ``counts``.
    """

    handles: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def map_shared_shingles(
    texts: DataFrame,
    n_shingles: int,
    shingle_size: int,
    map_fn: Callable[[SharedShingles], dict[str, np.ndarray]],
    output_ddl: str,
    shingles_per_partition: int = SHINGLES_PER_PARTITION,
) -> DataFrame:
    """Apply ``map_fn`` to each bucket's shared shingles and return rows with the schema ``output_ddl``.

    ``texts`` is scanned once. It must have a unique, uniformly distributed ``handle``, a non-null ``text``, and about
    ``n_shingles`` shingles in total. Each bucket or hash range holds at most about ``shingles_per_partition``
    shingles, but a single text is never split.
    """
    partition_bits = min(
        max((n_shingles // shingles_per_partition).bit_length(), _MIN_PARTITION_BITS),
        63 - _TAIL_BITS,
    )
    key_bits = partition_bits + _TAIL_BITS
    key_bytes = math.ceil(key_bits / 8)
    schema = arrow_schema(output_ddl)

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in iter_shingled_batches(batches, shingle_size):
            keys = np.concatenate(shingle_sets) >> np.uint64(64 - key_bits)
            yield batch.append_column(
                "keys",
                _pack_low_bytes(
                    keys, lengths_to_offsets(map(len, shingle_sets)), key_bytes
                ),
            )

    def count_shingles(bucket: pa.Table) -> pa.Table:
        return _compute_partial_counts(
            bucket["bundle"][0].as_py(), _unpacked(bucket["keys"], key_bytes)[0]
        )

    def look_up_counts(bucket: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        if not bucket_totals.num_rows:
            return schema.empty_table()
        shared_keys, counts = _sorted_totals(bucket_totals)
        keys, offsets = _unpacked(bucket["keys"], key_bytes)
        positions = shared_keys.searchsorted(keys)
        matches = np.flatnonzero(shared_keys.take(positions, mode="clip") == keys)
        handles = bucket["handle"].to_numpy()
        text_indices = offsets.searchsorted(matches, "right") - 1
        shared = SharedShingles(
            handles,
            np.diff(offsets),
            text_indices,
            keys[matches],
            counts[positions[matches]],
        )
        return pa.table(map_fn(shared), schema=schema)

    packed_sets = texts.select("handle", "text").mapInArrow(
        pack_keys, "handle bigint, keys binary"
    )
    buckets = packed_sets.withColumn(
        "bundle", pmod("handle", lit(2**partition_bits))
    ).groupBy("bundle")
    totals = (
        buckets.applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("hash_range")
        .applyInArrow(_merge_partial_counts, _COUNTS_SCHEMA)
    )
    return buckets.cogroup(totals.groupBy("bundle")).applyInArrow(
        look_up_counts, output_ddl
    )


def _compute_partial_counts(bucket_id: int, keys: np.ndarray) -> pa.Table:
    """Count a bucket's distinct keys, returning one row of key tails (low bits) and counts per non-empty hash range."""
    keys, counts = np.unique(keys, return_counts=True)
    starts = np.flatnonzero(np.diff(keys >> _TAIL_BITS, prepend=-1))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "bundle": np.full(len(starts), bucket_id),
            "hash_range": keys[starts] >> _TAIL_BITS,
            "tails": _pack_low_bytes(keys, offsets),
            "counts": _pack_low_bytes(counts, offsets),
        }
    )


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    """Replace one hash range's partial counts with global totals, dropping keys that occur only once."""
    tails, offsets = _unpacked(tallies["tails"])
    group_ids = np.unique(tails, return_inverse=True)[1]
    totals = np.bincount(group_ids, _unpacked(tallies["counts"])[0]).take(group_ids)
    shared_indices = np.flatnonzero(totals > 1)
    offsets = shared_indices.searchsorted(offsets)
    return (
        tallies.select(["bundle", "hash_range"])
        .append_column("tails", _pack_low_bytes(tails[shared_indices], offsets))
        .append_column(
            "counts",
            _pack_low_bytes(np.minimum(totals[shared_indices], 2**32 - 1), offsets),
        )
        .filter(np.diff(offsets) > 0)
    )


def _sorted_totals(bucket_totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return one bucket's shared keys in ascending order, along with their global counts."""
    bucket_totals = bucket_totals.sort_by("hash_range")
    tails, offsets = _unpacked(bucket_totals["tails"])
    hash_ranges = np.repeat(bucket_totals["hash_range"].to_numpy(), np.diff(offsets))
    return hash_ranges << _TAIL_BITS | tails, _unpacked(bucket_totals["counts"])[0]


def _pack_low_bytes(
    values: np.ndarray, offsets: np.ndarray, width: int = 4
) -> pa.Array:
    """Pack the low ``width`` bytes of each value, producing one binary element per pair of consecutive offsets."""
    data = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].ravel()
    buffers = [
        None,
        pa.py_buffer((width * offsets).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpacked(packed: pa.ChunkedArray, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``_pack_low_bytes`` into values and offsets."""
    offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy()) // width
    values = np.zeros((offsets[-1], 8), np.uint8)
    values[:, :width] = np.frombuffer(
        b"".join(python_values(packed)), np.uint8
    ).reshape(-1, width)
    return values.view("<i8").ravel(), offsets
