"""Assign shingle sets to small, overlapping candidate groups so that every similar pair shares a group.

Tiling over all documents of a given size would require an all-pairs comparison. Prefix filtering (Chaudhuri et al.,
2006; Xiao et al., 2008) avoids that without false negatives: under any global shingle order, two similar sets share a
shingle in their prefixes, roughly the first quarter of each. Rare shingles sort first, so boilerplate seldom produces
candidates.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from claimsift.llm.shingle_counts import SharedShingles, map_shared_shingles
from claimsift.llm.shingles import Similarity
from claimsift.operators.joins import attach_results
from claimsift.runtime.workspace import Store

_PREFIX_ENTRY_SCHEMA = "shingle bigint, handle bigint, size bigint, reach bigint"


def build_candidate_groups(
    texts: DataFrame, n_shingles: int, similarity: Similarity, store: Store
) -> DataFrame:
    """Return one row per ``group`` and member, with its ``handle``, ``size`` and ``reach``.

    ``reach`` is the size of the largest set the member can match in that group. ``texts`` has ``handle`` and ``text``
    columns and ``n_shingles`` shingles in total. Shingles with the same minimum handle (handles are randomly ordered)
    are merged into one group, so a cluster of near duplicates forms a few groups rather than one per shingle.
    """
    extract_prefixes = partial(_shared_prefix_entries, similarity)
    entries = store(
        map_shared_shingles(
            texts, n_shingles, similarity.words, extract_prefixes, _PREFIX_ENTRY_SCHEMA
        )
    )
    size, reach = col("size"), col("reach")
    # In a similar pair, both sets have a reach of at least the smaller set's size.
    shingles = (
        entries.groupBy("shingle")
        .agg(
            F.min("handle").alias("group"),
            F.min(when(reach >= size, size)).alias("smallest"),
            count("*").alias("n_sets"),
        )
        .where((col("n_sets") > 1) & isnotnull("smallest"))
    )
    members = attach_results(
        entries, shingles.drop("n_sets"), "shingle", "inner"
    ).where(reach >= col("smallest"))
    return store(
        members.groupBy("group", "handle", "size").agg(F.max("reach").alias("reach"))
    )


def _shared_prefix_entries(
    similarity: Similarity, shared: SharedShingles
) -> dict[str, np.ndarray]:
    """Return the shared shingles in each set's prefix, in the global order: by count, then by hash.

    Shingles unique to a set sort first, so the shared ones occupy the last positions. Shingles with colliding keys
    are treated as equal, which can add candidates but never loses a match.
    """
    set_indices = shared.owners
    sorted_keys = shared.keys[np.lexsort((shared.counts, set_indices))]
    sizes = shared.sizes[set_indices]
    positions = sizes - (
        np.cumsum(np.bincount(set_indices))[set_indices] - np.arange(len(set_indices))
    )
    in_prefix = positions < similarity.prefix_length(sizes)
    return {
        "shingle": sorted_keys[in_prefix],
        "handle": shared.handles[set_indices[in_prefix]],
        "size": sizes[in_prefix],
        "reach": similarity.reach(sizes[in_prefix], positions[in_prefix]),
    }
