"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id, their representative.
2. Representatives that could match are placed in small candidate groups (``build_candidate_groups``).
3. Each group is split into size-banded tiles, where bitmap signatures prune most pairs (``tiles``).
4. Sorted shingles are attached only to the remaining candidates, and intersected within the same tiles.

No link (matching pair) is lost to sampling or capping. Shingles are compared as 64-bit hashes, so two 1,000-word texts
have a hash collision about once in 10 ** 13 comparisons.

All functions take an integer ``key`` and full texts of any length, and ignore other columns. Null texts and texts with
no words never match. Rows with a null id never match either, and have null ids in the output. Duplicate rows are
treated like any other copies. Different texts with the same id are each compared, and representatives that share an id
belong to the same cluster. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from claimsift.llm.chunks import limit_arrow_batch_size
from claimsift.llm.columns import sanitize_text
from claimsift.llm.components import connected_components
from claimsift.llm.neighbourhoods import build_candidate_groups
from claimsift.llm.shingles import Similarity, iter_shingled_batches, signature
from claimsift.llm.survivors import (
    ROW_KEY_COLUMNS,
    build_row_key,
    apply_dedup_decisions,
)
from claimsift.llm.tiles import (
    BLOCK_ROWS,
    verify_links,
    assign_to_tiles,
    filter_by_signature,
    size_band,
)
from claimsift.operators.joins import attach_results, restrict_rows
from claimsift.runtime.workspace import Store, interim_tables, stored


@dataclass(frozen=True)
class TilingSettings:
    """Performance settings for the comparisons. They never affect the result.

    A tile compares two blocks of up to roughly ``block_rows`` sets. When only clusters are needed, about ``scouts``
    members of each group and size band are sampled as initial probes and compared with the others first.
    """

    block_rows: int = BLOCK_ROWS
    scouts: int = 32


class JoinResult(NamedTuple):
    """``pairs`` has one row per link between representatives: ``left_id``, the larger ``right_id``, ``n_shared``,
    ``n_union`` and ``jaccard``. ``members`` has ``doc_id``, ``n_shingles`` and ``representative`` per input row.
    """

    pairs: DataFrame
    members: DataFrame


DEFAULT_SIMILARITY = Similarity()
DEFAULT_TILING = TilingSettings()


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    tiling: TilingSettings = DEFAULT_TILING,
    key: str = "doc_id",
    text: str = "text",
) -> JoinResult:
    """Find all matching pairs. Output is quadratic in cluster size, which ``cluster_near_duplicates`` avoids."""
    with interim_tables(docs.sparkSession) as store, limit_arrow_batch_size(
        docs.sparkSession
    ):
        corpus = _PreparedCorpus(docs, key, text, similarity, tiling, store)
        links = corpus.links(
            corpus.group_members, _can_be_smaller_set(), spanning=False
        ).distinct()
        pairs = links.withColumn("jaccard", col("n_shared") / col("n_union"))
        return JoinResult(
            stored(pairs),
            stored(corpus.rows.select("doc_id", "n_shingles", "representative")),
        )


def count_links(join_result: JoinResult) -> DataFrame:
    """Return the join's members with ``n_links``, the number of other rows each one matches, including duplicates."""
    copy_counts = stored(
        join_result.members.where(col("n_shingles") > 0)
        .groupBy("representative")
        .count()
    )
    pairs = join_result.pairs
    edges = (
        pairs.select("left_id", "right_id")
        .union(pairs.select("right_id", "left_id"))
        .toDF("own", "representative")
    )
    duplicate_counts = copy_counts.select(
        col("representative").alias("own"), (col("count") - 1).alias("count")
    )
    link_counts = (
        attach_results(edges, copy_counts, "representative")
        .drop("representative")
        .union(duplicate_counts)
    )
    totals = link_counts.groupBy(col("own").alias("representative")).agg(
        F.sum("count").alias("n_links")
    )
    return attach_results(join_result.members, totals, "representative").fillna(
        0, "n_links"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    tiling: TilingSettings = DEFAULT_TILING,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its cluster) for each input row."""
    return _compute_clusters(docs, similarity, tiling, key, text).drop("handle")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    tiling: TilingSettings = DEFAULT_TILING,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, unchanged. Duplicate rows with a non-null id are kept once."""
    clusters = _compute_clusters(docs, similarity, tiling, key, text)
    return apply_dedup_decisions(
        docs,
        clusters.withColumn("kept", col("doc_id") == col("component_id")),
        key,
        text,
    )


def _compute_clusters(
    docs: DataFrame, similarity: Similarity, tiling: TilingSettings, key: str, text: str
) -> DataFrame:
    """Cluster the shingle sets in two passes, so work is linear rather than quadratic in the size of a cluster.

    The first pass compares a sample of the eligible members (see ``_can_be_smaller_set``) with their whole group. This
    resolves small groups and connects most of a large cluster. Every missing link involves an eligible member and a
    member outside its group's largest cluster, so the second pass compares the smaller of those two subsets with the
    rest of the group.
    """
    with interim_tables(docs.sparkSession) as store, limit_arrow_batch_size(
        docs.sparkSession
    ):
        corpus = _PreparedCorpus(docs, key, text, similarity, tiling, store)
        banded = corpus.group_members.withColumn("band", size_band(similarity))
        counted = attach_results(
            banded,
            banded.where(_can_be_smaller_set()).groupBy("group", "band").count(),
            ["group", "band"],
        )
        is_initial_probe = _can_be_smaller_set() & (
            pmod(xxhash64("group", "handle"), "count") < tiling.scouts
        )
        members = store(
            counted.withColumn("is_scout", is_initial_probe).drop("band", "count")
        )
        components = connected_components(
            corpus.links(members, col("is_scout")).select("left_id", "right_id")
        )

        remaining = members.where(~col("is_scout"))
        if remaining.where(_can_be_smaller_set()).count():
            remaining = store(_map_to_component_ids(remaining, "label", components))
            unresolved_groups = store(_find_unresolved_groups(remaining))
            if unresolved_groups.count():
                is_probe = when(col("few_lead"), _can_be_smaller_set()).otherwise(
                    col("label") != col("largest")
                )
                new_links = corpus.links(
                    store(
                        attach_results(remaining, unresolved_groups, "group", "inner")
                    ),
                    is_probe,
                )
                components = connected_components(
                    components.union(new_links.select("left_id", "right_id"))
                )

        rows = corpus.rows.select(
            *ROW_KEY_COLUMNS, "n_shingles", col("representative").alias("component_id")
        )
        return stored(_map_to_component_ids(rows, "component_id", components))


def _can_be_smaller_set() -> Column:
    """Check whether a member can be the smaller set of a link in its group. Texts that only share a passage cannot."""
    return col("reach") >= col("size")


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups that may have missing links, with the label of their ``largest`` cluster.

    ``few_lead`` is true if fewer members can be the smaller set of a link than lie outside that cluster.
    """
    count_exprs = [
        count("*").alias("n_all"),
        count_if(_can_be_smaller_set()).alias("n_lead"),
    ]
    cluster_sizes = members.groupBy("group", "label").agg(*count_exprs)
    n_outside = F.sum("n_all") - F.max("n_all")
    n_eligible = F.sum("n_lead")
    groups = cluster_sizes.groupBy("group").agg(
        F.max(struct("n_all", "label"))["label"].alias("largest"),
        (n_eligible < n_outside).alias("few_lead"),
        (least(n_eligible, n_outside) > 0).alias("is_open"),
    )
    return groups.where("is_open").drop("is_open")


def _map_to_component_ids(
    df: DataFrame, id_col: str, components: DataFrame
) -> DataFrame:
    """Replace each id in ``id_col`` with the smallest id in its connected component."""
    joined_df = attach_results(df, components.withColumnRenamed("node", id_col), id_col)
    return joined_df.withColumn(id_col, coalesce("component", id_col)).drop("component")


class _PreparedCorpus:
    """Intermediate tables used by both the pairwise join and clustering, valid for the lifetime of ``store``.

    ``rows`` has each row's key, ``n_shingles`` and ``representative``. ``group_members`` has the members of the
    candidate groups with their ``signature``, and their own id as ``label``.
    """

    def __init__(
        self,
        docs: DataFrame,
        key: str,
        text: str,
        similarity: Similarity,
        tiling: TilingSettings,
        store: Store,
    ):
        self._similarity = similarity
        self._tiling = tiling
        self._store = store
        texts = docs.select(
            *build_row_key(docs, key, text), sanitize_text(text).alias("text")
        )
        features = store(
            _compute_shingle_features(
                texts, similarity.words, "digest", xxh3_128_digest
            )
        )

        is_comparable = isnotnull("doc_id") & (col("n_shingles") > 0)
        min_row_key = F.min(struct(*ROW_KEY_COLUMNS)).alias("first")
        copy_counts = (
            features.where(is_comparable)
            .groupBy("digest")
            .agg(min_row_key, count("*").alias("n_copies"))
        )
        joined_df = attach_results(
            features.drop("signature"), copy_counts.where(col("n_copies") > 1), "digest"
        )
        self.rows = store(
            joined_df.select(
                *ROW_KEY_COLUMNS,
                "n_shingles",
                coalesce(when(is_comparable, col("first.doc_id")), "doc_id").alias(
                    "representative"
                ),
                when(is_comparable, col("first") == struct(*ROW_KEY_COLUMNS)).alias(
                    "kept"
                ),
            )
        )
        self._texts = apply_dedup_decisions(
            texts.where(isnotnull("doc_id")),
            self.rows.where(isnotnull("kept")),
            "doc_id",
            "text",
            store,
        )
        groups = build_candidate_groups(
            self._texts,
            features.agg(F.sum("n_shingles")).first()[0] or 0,
            similarity,
            store,
        )
        signatures = features.drop("digest").withColumnsRenamed(
            {"n_shingles": "size", "doc_id": "label"}
        )
        member_signatures = restrict_rows(signatures, groups, "handle").distinct()
        self.group_members = store(groups.join(member_signatures, ["handle", "size"]))

    def links(
        self, members: DataFrame, is_probe: Column, spanning: bool = True
    ) -> DataFrame:
        """Find the links within each group between its probes and all members with a different label."""
        similarity = self._similarity
        tile_assignments = assign_to_tiles(
            members.withColumn("is_probe", is_probe),
            similarity,
            self._tiling.block_rows,
        )
        candidates = self._store(filter_by_signature(tile_assignments, similarity))
        sets = _compute_shingle_features(
            restrict_rows(self._texts, candidates, "handle"),
            similarity.words,
            "shingles",
            bytes,
        )
        with_shingles = candidates.join(
            sets.withColumnRenamed("n_shingles", "size"), ["handle", "size"]
        )
        return verify_links(with_shingles, similarity, spanning)


def _compute_shingle_features(
    texts: DataFrame,
    n_words: int,
    output_col: str,
    encode: Callable[[np.ndarray], bytes],
) -> DataFrame:
    """Replace each text with ``n_shingles``, ``signature`` and ``output_col``, its shingle set encoded by ``encode``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in iter_shingled_batches(batches, n_words):
            features = [
                pa.array(map(feature_fn, shingle_sets))
                for feature_fn in (len, signature, encode)
            ]
            yield pa.record_batch(
                [*batch.columns, *features],
                [*ROW_KEY_COLUMNS, "n_shingles", "signature", output_col],
            )

    schema = f"doc_id bigint, handle bigint, n_shingles bigint, signature binary, {output_col} binary"
    return texts.select(*ROW_KEY_COLUMNS, "text").mapInArrow(extract_features, schema)
