"""Deduplicate rows by key and restore duplicates from their counts.

Rows with the same ``key`` are treated as duplicates. Keys may be arbitrarily skewed, so groups are always reduced
with partial aggregation, never with a window function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    min_by,
    raise_error,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimsift.functions.columns import quoted
from claimsift.runtime.session import shuffle_partitions
from claimsift.schemas import Key, key_columns

N_COPIES = "n_copies"
COPY_NO = "copy_no"
COPIES_PER_CHUNK = 10_000
ROW_DIGEST = ("_digest_high", "_digest_low")
KEY_CONFLICT_MESSAGE = "different rows are equal in the key ({}); name more columns with --key, or none to compare whole rows"

# Above this column count, aggregating a single struct is faster. Otherwise columns stay separate to allow pruning.
_MAX_NARROW_COLUMNS = 8


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of all values in a row."""
    values = [
        (
            col(quoted(name)).cast("string")
            if "map<" in dtype or "variant" in dtype
            else quoted(name)
        )
        for name, dtype in df.dtypes
    ]
    # xxhash64 skips nulls, so hash their positions as well.
    null_mask = expr(
        f"array({', '.join(f'isnull({quoted(name)})' for name in df.columns)})"
    )
    return xxhash64(lit(seed), null_mask, *values)


def with_row_digest(df: DataFrame) -> DataFrame:
    """Add the two ``ROW_DIGEST`` columns, which form a 128-bit hash key for identifying exact duplicates."""
    return df.withColumns(
        {name: row_hash(df, seed) for seed, name in enumerate(ROW_DIGEST, start=1)}
    )


def one_per_key(df: DataFrame, key: Key) -> DataFrame:
    """Deduplicate by ``key``, keeping an arbitrary row from each group."""
    return df.dropDuplicates(key_columns(key))


def deduplicate_with_counts(df: DataFrame, key: Key, verify: bool = False) -> DataFrame:
    """Deduplicate by ``key`` and add each key's original row count as ``n_copies``.

    With ``verify``, the job fails if rows with the same key differ, instead of silently keeping the first.
    """
    if reserved_cols := {N_COPIES, COPY_NO} & set(df.columns):
        raise ValueError(
            f"rename the column(s) {', '.join(sorted(reserved_cols))}, as counting copies needs the name"
        )
    key = key_columns(key)
    value_cols = [quoted(name) for name in df.columns if name not in key]
    input_df, n_copies = df, count("*")
    if verify and value_cols:
        input_df = df.withColumn("_content", row_hash(df))
        conflict_error = raise_error(KEY_CONFLICT_MESSAGE.format(", ".join(key)))
        n_copies = when(F.min("_content") == F.max("_content"), n_copies).otherwise(
            conflict_error
        )
    grouped = input_df.groupBy(*map(quoted, key))
    n_copies = n_copies.alias(N_COPIES)
    if len(value_cols) > _MAX_NARROW_COLUMNS:
        deduped_df = grouped.agg(
            n_copies, first(struct(*value_cols)).alias("_others")
        ).select("*", "_others.*")
    else:
        deduped_df = grouped.agg(
            n_copies, *(expr(f"first({name}) AS {name}") for name in value_cols)
        )
    return deduped_df.select(*map(quoted, df.columns), N_COPIES)


def expand_copies(counted: DataFrame, most_copies: int | None = None) -> DataFrame:
    """Reverse ``deduplicate_with_counts``, numbering the copies of each row from 0 in ``copy_no``.

    Large groups are first split into chunks and repartitioned to avoid skew. If the maximum ``n_copies`` is known,
    pass it as ``most_copies`` to skip the scan for large groups when there are none.
    """
    n_copies = col(N_COPIES)
    unsplit_df = counted.withColumn("_first_copy", lit(0).cast("bigint"))
    if most_copies is not None and most_copies <= COPIES_PER_CHUNK:
        chunks_df = unsplit_df
    else:
        repartitioned_df = (
            counted.where(n_copies > COPIES_PER_CHUNK)
            .withColumn(
                "_first_copy",
                explode(sequence(lit(0), n_copies - 1, lit(COPIES_PER_CHUNK))),
            )
            .repartition(shuffle_partitions(counted.sparkSession))
        )
        chunks_df = unsplit_df.where(n_copies <= COPIES_PER_CHUNK).unionByName(
            repartitioned_df
        )
    last_copy = least(col("_first_copy") + COPIES_PER_CHUNK, n_copies) - 1
    return chunks_df.withColumn(
        COPY_NO, explode(sequence("_first_copy", last_copy))
    ).drop(N_COPIES, "_first_copy")


def first_per_key(df: DataFrame, key: Key, order: Sequence[Column | str]) -> DataFrame:
    """Return the first row for each key when sorted ascending by ``order``."""
    return _pick_per_key(df, key_columns(key), order, min_by)


def last_per_key(df: DataFrame, key: Key, order: Sequence[Column | str]) -> DataFrame:
    """Return the last row for each key when sorted ascending by ``order``."""
    return _pick_per_key(df, key_columns(key), order, max_by)


def _pick_per_key(
    df: DataFrame,
    key: list[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = struct(*(quoted(name) for name in df.columns if name not in key))
    deduped_df = df.groupBy(*key).agg(
        agg_func(value_struct, struct(*order)).alias("_picked")
    )
    return deduped_df.select(*key, "_picked.*").select(*map(quoted, df.columns))
