"""Skew-tolerant joins that base broadcast decisions on row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from claimsift.functions.columns import quoted
from claimsift.operators.copies import one_per_key, row_hash
from claimsift.runtime.session import bucket_bits
from claimsift.runtime.workspace import observe_aggregates, stored
from claimsift.schemas import Key, key_columns

BROADCAST_ROWS = 1_000_000

# A key bitmap has at most 2**BITMAP_BITS bits: about four million rows of 64-bit words.
BITMAP_BITS = 28

_AVERAGE_BUCKETS_PER_SALT = 4
_MIN_ROWS_PER_SALT = 100


def broadcast_if_small(narrow_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``n_rows``, an upper bound on its row count, is within the threshold."""
    return broadcast(narrow_df) if n_rows <= BROADCAST_ROWS else narrow_df


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that the next join shuffles both sides, regardless of Spark's size estimates.

    Those estimates are based on compressed file sizes and ignore the rows that ``explode`` adds.
    """
    return df.hint("merge")


def attach_results(
    df: DataFrame,
    results: DataFrame,
    key: Key,
    how: str = "left",
    most_rows: int | None = None,
) -> DataFrame:
    """Join the non-key columns of ``results``, which must have at most one row per key, to ``df``.

    With ``how="inner"``, unmatched rows are dropped. Skew detection is skipped if ``most_rows``, an upper bound on the
    row count of ``df``, is too small for any key to be hot.
    """
    key = key_columns(key)
    result_columns = [name for name in results.columns if name not in key]
    skip_skew_check = most_rows is not None and most_rows <= 2 * _MIN_ROWS_PER_SALT
    joined = (
        df.join(results, key, how)
        if skip_skew_check
        else salted_join(df, results, key, how)
    )
    return joined.select(*map(quoted, [*df.columns, *result_columns]))


def attach_narrow_results(
    df: DataFrame, results: DataFrame, key: Key, n_results: int
) -> DataFrame:
    """Like ``attach_results``, for at most ``n_results`` narrow rows. Broadcast small results to avoid shuffling ``df``."""
    if n_results > BROADCAST_ROWS:
        return attach_results(df, results, key)
    return df.join(broadcast(results), key_columns(key), "left")


def salted_join(
    left: DataFrame, right: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Join with salting: spread the hot keys of ``left`` across tasks and replicate the matching rows of ``right``.

    Keys are hashed into at most 65,536 buckets and counted in one pass over the key columns. Only skewed
    buckets are salted, so without a hot key this is a plain join.
    """
    key = key_columns(key)
    n_buckets = 2 ** bucket_bits(left.sparkSession)
    bucket = pmod(_key_hash(left, key), lit(n_buckets)).cast("int")
    bucket_sizes = dict(left.groupBy(bucket).count().collect())
    rows_per_salt = max(
        _AVERAGE_BUCKETS_PER_SALT * sum(bucket_sizes.values()) // n_buckets,
        _MIN_ROWS_PER_SALT,
    )
    salt_counts = {
        bucket_id: -(-size // rows_per_salt)
        for bucket_id, size in bucket_sizes.items()
        if size > 2 * rows_per_salt
    }
    if not salt_counts:
        return left.join(right, key, how)

    salt_count_map = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )
    n_salts = coalesce(try_element_at(salt_count_map, bucket), lit(1))
    # Row hash plus input partition id spreads even identical rows and, unlike a random salt, is stable across retries.
    salt = pmod(shiftright(row_hash(left), 32) + spark_partition_id(), n_salts).cast(
        "int"
    )
    salted = left.withColumn("_salt", when(n_salts > 1, salt).otherwise(0))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def exclude_rows(
    df: DataFrame, taken: DataFrame, key: Key, n_keys: int | None = None
) -> DataFrame:
    """Anti join ``df`` with ``taken``, preserving duplicates. ``n_keys`` is the row count of ``taken``, if known."""
    return _filter_by_keys(df, taken, key_columns(key), "left_anti", n_keys)


def restrict_rows(
    df: DataFrame, wanted: DataFrame, key: Key, n_keys: int | None = None
) -> DataFrame:
    """Semi join ``df`` with ``wanted``, preserving duplicates. ``n_keys`` is the row count of ``wanted``, if known."""
    return _filter_by_keys(df, wanted, key_columns(key), "left_semi", n_keys)


def split_by_duplicate_keys(
    df: DataFrame, duplicate_keys: DataFrame, key: Key, n_repeated: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely not in ``duplicate_keys``, and all other rows.

    Keys are compared by hash and may be null. ``n_repeated`` is the row count of ``duplicate_keys``.
    """
    key_hash = xxhash64(*map(quoted, key_columns(key)))
    hashed_df = df.withColumn("_key_hash", key_hash)
    duplicate_hashes = duplicate_keys.select(key_hash.alias("_key_hash"))
    unique_rows, possible_duplicates = (
        filter_fn(hashed_df, duplicate_hashes, "_key_hash", n_repeated)
        for filter_fn in (exclude_rows, restrict_rows)
    )
    return unique_rows.drop("_key_hash"), possible_duplicates.drop("_key_hash")


def deduplicate_wide_table(df: DataFrame, key: Key) -> tuple[DataFrame, int]:
    """Deduplicate a wide table like ``one_per_key``, returning the result and its row count.

    Duplicate keys are identified from the key columns alone, and only their rows are shuffled for deduplication.
    """
    key_counts, get_totals = observe_aggregates(
        df.groupBy(*key_columns(key)).count(), count("*"), count_if(col("count") > 1)
    )
    duplicate_keys = stored(key_counts.where(col("count") > 1))
    n_keys, n_duplicate_keys = get_totals()
    if not n_duplicate_keys:
        return df, n_keys
    unique_rows, possible_duplicates = split_by_duplicate_keys(
        df, duplicate_keys, key, n_duplicate_keys
    )
    return unique_rows.unionByName(one_per_key(possible_duplicates, key)), n_keys


def fetch_rows(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return one row of ``table`` for each matching key in ``wanted``.

    The scan is pruned to the range of the keys, and few non-matching rows are shuffled.
    """
    n_rows, min_key, max_key = wanted.agg(count("*"), F.min(key), F.max(key)).first()
    in_range = table.where(col(key).between(lit(min_key), lit(max_key)))
    if n_rows <= BROADCAST_ROWS:
        return one_per_key(
            in_range.join(broadcast(wanted.select(key)), key, "left_semi"), key
        )
    candidates = one_per_key(prefilter_by_keys(in_range, wanted, key, n_rows), key)
    return candidates.join(wanted.select(key).distinct(), key, "left_semi")


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, key: Key, n_keys: int
) -> DataFrame:
    """Filter ``df`` to the ``n_keys`` keys in ``wanted`` without shuffling it, allowing false positives.

    This shrinks a wide table before an exact join when there are too many keys to broadcast. A fixed-size bitmap of
    their hashes is broadcast instead. If the bitmap would be too saturated to help, ``df`` is returned unchanged.
    """
    return (
        _join_bitmap(df, wanted, key_columns(key), "left_semi")
        if n_keys <= 2**BITMAP_BITS
        else df
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, preserving duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _filter_by_keys(
    df: DataFrame, other: DataFrame, key: list[str], how: str, n_keys: int | None
) -> DataFrame:
    keys = other.select(*key)
    n_keys = keys.count() if n_keys is None else n_keys
    if n_keys <= BROADCAST_ROWS:
        joined = df.join(broadcast(keys), key, how)
    else:
        joined = salted_join(
            prefilter_by_keys(df, keys, key, n_keys), keys.distinct(), key, how
        )
        if how == "left_anti" and n_keys <= 2**BITMAP_BITS:
            joined = joined.unionByName(_join_bitmap(df, keys, key, how))
    return joined.select(*map(quoted, df.columns))


def _join_bitmap(df: DataFrame, keys: DataFrame, key: list[str], how: str) -> DataFrame:
    """Filter ``df`` by a bitmap of key hashes: ``left_semi`` keeps possible matches, ``left_anti`` definite non-matches."""
    bit_index = pmod(_key_hash(df, key), lit(2**BITMAP_BITS)).cast("int")
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        how,
    )


def _key_hash(df: DataFrame, key: list[str]) -> Column:
    """Hash the join key consistently on both sides of a join.

    Keys are cast to ``df``'s types because equal numbers of different types hash differently.
    """
    return xxhash64(
        *(col(quoted(name)).try_cast(df.schema[name].dataType) for name in key)
    )
