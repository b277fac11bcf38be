"""PartEnum (Arasu et al., 2006): an exact self-join of binary vectors at a Hamming distance of at most two.

The dimensions are hash-partitioned into ``n_parts`` parts. Two vectors within the distance differ in at most two
parts, so they are equal on all the others. For each way to omit two parts, the vector's projection onto the remaining
parts forms a signature. Close vectors therefore share a signature and can be found with an equi-join.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    col,
    explode,
    lit,
    pmod,
    transform,
    xxhash64,
)

from claimsift.operators.joins import never_broadcast, salted_join
from claimsift.runtime.workspace import Store

MAX_DISTANCE = 2

# Yields 28 signatures, each covering three quarters of the dimensions.
N_PARTS = 8


def find_candidate_pairs(
    items: DataFrame, store: Store, n_parts: int = N_PARTS
) -> DataFrame:
    """Return candidate pairs with ``first`` < ``second``. Every pair within ``MAX_DISTANCE`` appears at least once.

    ``items`` has the columns ``item``, any small orderable value, and ``vector``, the sorted array of dimensions set
    to 1. Pairs that share a signature are kept only if their vectors, XOR-folded to 64 bits, are within the distance.
    """
    if n_parts <= MAX_DISTANCE:
        raise ValueError(f"there must be more than {MAX_DISTANCE} parts, not {n_parts}")
    vector = col("vector")
    hashed = store(
        items.select(
            "item",
            _xor_fold(vector).alias("bits"),
            _projection_hashes(vector, n_parts).alias("parts"),
        )
    )
    signatures = [
        xxhash64(lit(index), *(col("parts")[part] for part in included_parts))
        for index, included_parts in enumerate(
            combinations(range(n_parts), n_parts - MAX_DISTANCE)
        )
    ]
    item_signatures = never_broadcast(
        hashed.select("item", "bits", explode(array(*signatures)))
    )
    join_sides = [
        item_signatures.toDF(side, f"{side}_bits", "signature")
        for side in ("first", "second")
    ]
    is_close = (
        bit_count(col("first_bits").bitwiseXOR(col("second_bits"))) <= MAX_DISTANCE
    )
    pairs = salted_join(*join_sides, "signature").where(
        is_close & (col("first") < col("second"))
    )
    return pairs.select("first", "second")


def _projection_hashes(vector: Column, n_parts: int) -> Column:
    """Return the hash of the vector's projection onto each part."""

    def hash_projection(part: Column) -> Column:
        return xxhash64(
            F.filter(
                vector, lambda dimension: pmod(F.hash(dimension), lit(n_parts)) == part
            )
        )

    return transform(lit(list(range(n_parts))), hash_projection)


def _xor_fold(vector: Column) -> Column:
    """XOR-fold a vector to 64 bits, flipping one bit per dimension. Folding never increases the Hamming distance."""
    one = lit(1).cast("bigint")

    def flip_bit(bits: Column, dimension: Column) -> Column:
        return bits.bitwiseXOR(
            call_function(
                "shiftleft", one, pmod(xxhash64(dimension), lit(64)).cast("int")
            )
        )

    return aggregate(vector, lit(0).cast("bigint"), flip_bit)
