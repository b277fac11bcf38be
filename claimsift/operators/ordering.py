"""Ranks, running aggregates and top-k over groups of any size.

A plain window processes each group in a single task. This module splits the sort order into range buckets instead:
each bucket is aggregated in its own window, then combined with the aggregate of the group's preceding buckets. A row's
bucket depends only on its values, so task retries are deterministic.

All sort keys are ascending; negate a numeric key for descending order. Together they must be unique within a group.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from claimsift.functions.columns import as_column, quoted
from claimsift.runtime.session import bucket_bits

RANGE_BUCKET = "_slice"
MAX_RANGE_BUCKETS = 2**16

# Keys sampled per bucket when buckets must be balanced. Bucket sizes then vary by about a sixth.
_SAMPLES_PER_BUCKET = 32

type SortKeys = Sequence[Column | str]
# Adds each row's bucket number as the RANGE_BUCKET column.
type Slicer = Callable[[DataFrame], DataFrame]


def make_range_bucketizer(
    df: DataFrame, keys: SortKeys, n_buckets: int | None = None
) -> Slicer:
    """Build a bucketizer that splits ``df`` into similarly sized range buckets, numbered in ``keys`` order.

    The boundaries are a random sample of at most 65,536 distinct keys, computed in one pass. The bucketizer works on
    any DataFrame with the same columns, so ``df`` may be a cheaper proxy, such as the input before deduplication.
    By default there are several buckets per shuffle task. With ``n_buckets`` there are at most that many, more evenly
    sized, and they depend only on the keys.
    """
    if n_buckets is not None and not 1 <= n_buckets <= MAX_RANGE_BUCKETS:
        raise ValueError(
            f"cannot cut a table into {n_buckets} parts; the limits are 1 and {MAX_RANGE_BUCKETS}"
        )
    keys_df = df.select(*_key_fields(keys))
    key_hash = xxhash64(*keys_df.columns)
    n_samples = (
        n_buckets * _SAMPLES_PER_BUCKET
        if n_buckets
        else 2 ** bucket_bits(df.sparkSession) - 1
    )
    grouped = keys_df.groupBy(pmod(key_hash, lit(n_samples)))
    samples = grouped.agg(
        struct(*(min_by(name, key_hash).alias(name) for name in keys_df.columns)).alias(
            "boundary"
        )
    )
    sorted_samples = samples.agg(sort_array(collect_list("boundary")).alias("keys"))
    bounds = _select_bucket_bounds(col("keys"), n_buckets) if n_buckets else col("keys")
    return _bucketizer_from_bounds(sorted_samples.select(bounds), keys)


def make_weighted_bucketizer(
    df: DataFrame, keys: SortKeys, weight: Column, max_weight: int
) -> Slicer:
    """Build a bucketizer that caps each bucket's total weight, excluding its first row, at ``max_weight``.

    The buckets do not depend on partitioning. ``df`` must have one row per key, with positive integer weights whose
    total fits in at most 65,536 buckets.
    """
    cumulative_df = running_sums(df, [], keys, {"_through": weight})
    start = col("_through") - weight
    end = col("_through")
    boundary_rows = cumulative_df.where(
        (start > 0) & (ceil(end / max_weight) > ceil(start / max_weight))
    )
    return _bucketizer_from_bounds(
        boundary_rows.agg(sort_array(collect_list(struct(*_key_fields(keys))))), keys
    )


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: SortKeys,
    values: Mapping[str, Column],
    bucketizer: Slicer | None = None,
) -> DataFrame:
    """Add the running sum of each of ``values`` within each group, including the current row."""
    return _running_aggregate(
        df,
        by,
        order,
        values,
        bucketizer,
        F.sum,
        lambda local, prefix: local + coalesce(prefix, lit(0)),
    )


def running_minima(
    df: DataFrame, by: Sequence[str], order: SortKeys, values: Mapping[str, Column]
) -> DataFrame:
    """Add the running minimum of each of ``values`` within each group, including the current row and ignoring nulls."""
    return _running_aggregate(df, by, order, values, None, F.min, least)


def with_lag(
    df: DataFrame, by: Sequence[str], order: SortKeys, value: Column, out: str
) -> DataFrame:
    """Add ``value`` from the previous row in the group, or null for the group's first row."""
    # The previous row has the largest sort key of all preceding rows.
    keyed_value = struct(struct(*order).alias("place"), value.alias("value"))
    lagged = _running_aggregate(
        df, by, order, {out: keyed_value}, None, F.max, greatest, last_row=-1
    )
    return lagged.withColumn(out, col(out)["value"])


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: SortKeys,
    out: str,
    bucketizer: Slicer | None = None,
) -> DataFrame:
    """Number each group's rows from 1 without gaps."""
    return running_sums(df, by, order, {out: lit(1)}, bucketizer)


def top_k(
    df: DataFrame, by: Sequence[str], order: SortKeys, k: int, out: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, or all if it has fewer, numbered from 1."""
    if k < 0:
        raise ValueError(f"cannot keep {k} rows")
    # Below this threshold Spark keeps only k rows per group before the shuffle, so a plain window is safe.
    if k < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            out, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = with_row_number(df, by, order, out)
    return ranked.where(col(out) <= k).withColumn(out, col(out).cast("int"))


def _key_fields(keys: SortKeys) -> list[Column]:
    return [as_column(key).alias(f"key{index}") for index, key in enumerate(keys)]


def _bucketizer_from_bounds(bounds_df: DataFrame, keys: SortKeys) -> Slicer:
    """Build a bucketizer from the single value in ``bounds_df``: sorted lower bounds of all buckets but the first."""
    boundaries = json.loads(bounds_df.select(to_json(bounds_df[0])).first()[0])
    data_type = bounds_df.schema[0].dataType

    def assign_buckets(df: DataFrame) -> DataFrame:
        # Binary search with one projection per step, which supports codegen, unlike a loop in a lambda.
        bucketed = df.withColumns(
            {"_keys": struct(*_key_fields(keys)), RANGE_BUCKET: lit(0)}
        )
        for bit in reversed(range(len(boundaries).bit_length())):
            midpoints = from_json(
                lit(json.dumps(boundaries[2**bit - 1 :: 2 ** (bit + 1)])), data_type
            )
            upper_half = when(
                get(midpoints, col(RANGE_BUCKET)) <= col("_keys"), 1
            ).otherwise(0)
            bucketed = bucketed.withColumn(
                RANGE_BUCKET, 2 * col(RANGE_BUCKET) + upper_half
            )
        return bucketed.drop("_keys")

    return assign_buckets


def _select_bucket_bounds(items: Column, n_buckets: int) -> Column:
    """Split an array into ``n_buckets`` equal buckets and return the starting item of each bucket after the first."""
    return F.filter(
        items,
        lambda _, i: (i > 0) & (i.cast("bigint") * n_buckets % size(items) < n_buckets),
    )


def _running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: SortKeys,
    values: Mapping[str, Column],
    bucketizer: Slicer | None,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    last_row: int = Window.currentRow,
) -> DataFrame:
    """Run ``aggregate`` within each bucket, then ``combine`` it with the aggregate of the group's preceding buckets."""
    bucketed = df.transform(bucketizer or make_range_bucketizer(df, [*by, *order]))
    partition_cols = [*by, RANGE_BUCKET]

    # Buckets are ordered by group and sort keys together, so each continues at most one group from the previous
    # bucket. The prefix aggregates therefore have at most one row per bucket, regardless of group and row counts.
    prefix_window = (
        Window.partitionBy(*by)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        bucketed.groupBy(*partition_cols)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            struct(*partition_cols).alias("_piece"),
            count("*").over(prefix_window).alias("_n_earlier"),
            struct(
                *(
                    aggregate(col(name)).over(prefix_window).alias(name)
                    for name in values
                )
            ).alias("_earlier"),
        )
        .where(col("_n_earlier") > 0)
    )

    local_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, last_row)
    )
    local_aggs = struct(
        *(
            aggregate(value).over(local_window).alias(name)
            for name, value in values.items()
        )
    )
    joined = bucketed.withColumn("_own", local_aggs).join(
        broadcast(prefix_aggs), struct(*partition_cols) == col("_piece"), "left"
    )
    results = [
        combine(col("_own")[name], col("_earlier")[name]).alias(name) for name in values
    ]
    return joined.select(*map(quoted, df.columns), *results)
