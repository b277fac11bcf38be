"""Pairwise comparison within groups using size-banded tiles: a signature prefilter, then exact verification.

Group members are bucketed into size bands so that only members of the same or adjacent bands can match. Each band is
split into blocks of bounded size, and a tile is a pair of blocks. Rows are shuffled by tile, and pairs are generated
only within a tile. Only pairs containing a *probe* are compared, so the caller controls how much of a group is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from claimsift.llm.chunks import arrow_schema, python_values
from claimsift.llm.shingles import Similarity, intersection_size, signature_matrix
from claimsift.operators.joins import attach_results
from claimsift.runtime.session import shuffle_partitions

BLOCK_ROWS = 1_024
BLOCK_SHINGLES = 2**20

LINK_SCHEMA = "left_id bigint, right_id bigint, n_shared bigint, n_union bigint"

_ROWS_PER_BATCH = 10_000


class _TileEntry(NamedTuple):
    """A shingle set assigned to a tile. Sets with the same ``label`` are already connected and are not compared."""

    tile: int
    is_left: bool
    is_right: bool
    handle: int
    label: int
    size: int
    reach: int
    signature: bytes
    doc_id: int | None = None
    shingles: bytes | None = None


_TILE_ENTRY_SCHEMA = "tile bigint, is_left boolean, is_right boolean, handle bigint, label bigint, size bigint, reach bigint"


def size_band(similarity: Similarity) -> Column:
    return floor(log("size") / similarity.band_width)


def assign_to_tiles(
    members: DataFrame, similarity: Similarity, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Replicate each member once per tile it belongs to, adding ``tile``, ``is_left`` and ``is_right``.

    ``members`` is a materialized table with ``group``, ``handle``, ``size`` and ``is_probe``. Blocks are limited to
    roughly ``block_rows`` sets, or fewer when the sets are large.
    """
    banded = members.withColumn("band", size_band(similarity))
    cell_counts = banded.groupBy("group", "band", "is_probe").count()
    max_set_size = exp((col("band") + 1) * similarity.band_width)
    capacity = least(ceil(BLOCK_SHINGLES / max_set_size), lit(block_rows))
    cell = struct(
        "band", "is_probe", "count", ceil(col("count") / capacity).alias("n_blocks")
    )
    # Sizes fit in 31 bits, so the number of bands per group is bounded regardless of its member count.
    layouts = cell_counts.groupBy("group").agg(collect_list(cell).alias("cells"))

    def is_own_cell(other: Column) -> Column:
        return (other["band"] == col("band")) & (other["is_probe"] == col("is_probe"))

    def is_partner_cell(other: Column) -> Column:
        has_other_members = ~is_own_cell(other) | (other["count"] > 1)
        return (
            (F.abs(other["band"] - col("band")) <= 1)
            & (other["is_probe"] | col("is_probe"))
            & has_other_members
        )

    block_index = pmod(
        xxhash64("handle"), F.filter("cells", is_own_cell)[0]["n_blocks"]
    )
    own_block = col("own_block")
    partner_block = xxhash64("partner.band", "partner.is_probe", "partner_number")
    return (
        attach_results(banded, layouts, "group", "inner")
        .withColumn("own_block", xxhash64("band", "is_probe", block_index))
        .withColumn("partner", explode(F.filter("cells", is_partner_cell)))
        .withColumn(
            "partner_number", explode(sequence(lit(0), col("partner.n_blocks") - 1))
        )
        .select(
            xxhash64(
                "group",
                least(own_block, partner_block),
                greatest(own_block, partner_block),
            ).alias("tile"),
            (own_block <= partner_block).alias("is_left"),
            (own_block >= partner_block).alias("is_right"),
            *members.drop("group", "is_probe").columns,
        )
    )


def filter_by_signature(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep entries with a candidate in their tile that passes the signature prefilter, and drop the signatures."""
    schema = arrow_schema(_TILE_ENTRY_SCHEMA)

    def filter_tile(tile: list[_TileEntry]) -> Iterator[_TileEntry]:
        has_candidate = np.zeros(len(tile), bool)
        for i, candidates in _iter_candidates(
            tile, np.array([entry.label for entry in tile]), similarity
        ):
            has_candidate[i] = has_candidate[candidates] = True
        return (tile[i] for i in np.flatnonzero(has_candidate))

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (entry for tile in _iter_tiles(batches) for entry in filter_tile(tile)),
            schema,
        )

    return _partition_by_tile(entries.select(*schema.names, "signature")).mapInArrow(
        filter_partition, _TILE_ENTRY_SCHEMA
    )


def verify_links(
    entries: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    """Return links verified by exact intersection of the sorted ``shingles``. Links may be duplicated across tiles.

    With ``spanning``, a tile skips pairs already connected by its earlier links, so it emits fewer links than entries.
    """
    schema = arrow_schema(LINK_SCHEMA)

    def verify_tile(tile: list[_TileEntry]) -> Iterator[tuple[int, int, int, int]]:
        labels = np.array([entry.label for entry in tile])
        sets = [np.frombuffer(entry.shingles, np.uint64) for entry in tile]
        for i, candidates in _iter_candidates(tile, labels, similarity):
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                n_shared = intersection_size(sets[i], sets[j])
                total_size = len(sets[i]) + len(sets[j])
                if similarity.allows(total_size - 2 * n_shared, total_size):
                    yield *sorted(
                        [tile[i].doc_id, tile[j].doc_id]
                    ), n_shared, total_size - n_shared
                    if spanning:
                        labels[labels == labels[j]] = labels[i]
                        candidates = candidates[labels[candidates] != labels[i]]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (link for tile in _iter_tiles(batches) for link in verify_tile(tile)),
            schema,
        )

    return _partition_by_tile(entries.select(*_TileEntry._fields)).mapInArrow(
        verify_partition, LINK_SCHEMA
    )


def _iter_candidates(
    tile: list[_TileEntry], labels: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left index with the right indices that pass the size and signature filters, most similar first."""
    is_left, is_right, sizes, max_match_sizes = np.array(
        [(e.is_left, e.is_right, e.size, e.reach) for e in tile]
    ).T
    signatures = signature_matrix([entry.signature for entry in tile])
    pending = is_right.astype(bool)
    for i in np.flatnonzero(is_left):
        # When a block is paired with itself, every entry is on both sides, so avoid comparing a pair twice.
        pending[i] = False
        candidates = np.flatnonzero(
            pending
            & (labels != labels[i])
            & (sizes <= max_match_sizes[i])
            & (max_match_sizes >= sizes[i])
        )
        if len(candidates):
            min_difference = np.bitwise_count(
                signatures[candidates] ^ signatures[i]
            ).sum(axis=1, dtype=np.int64)
            may_match = similarity.allows(min_difference, sizes[candidates] + sizes[i])
            if may_match.any():
                yield i, candidates[may_match][
                    np.argsort(min_difference[may_match], kind="stable")
                ]


def _partition_by_tile(entries: DataFrame) -> DataFrame:
    return entries.repartition(
        shuffle_partitions(entries.sparkSession), "tile"
    ).sortWithinPartitions("tile", "handle")


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[_TileEntry]]:
    entries = (
        _TileEntry(*values)
        for batch in batches
        for values in zip(*map(python_values, batch.columns))
    )
    return (list(tile) for _, tile in groupby(entries, attrgetter("tile")))


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pydict(
            dict(zip(schema.names, zip(*batch_rows))), schema
        )
