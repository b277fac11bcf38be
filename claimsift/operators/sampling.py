"""Random samples, shuffles and splits determined by the seed and the data, regardless of row order or partitioning.

``key`` names the columns that identify a row: rows with the same key must be exact duplicates, or exact-size sampling
fails. Duplicates still count as separate rows and are sampled individually. If only the full set of columns
identifies a row, use the key added by ``with_row_digest``.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, shiftright, try_divide, when

from claimsift.functions.draws import random_bits, random_uniform
from claimsift.operators.copies import one_per_key
from claimsift.operators.joins import broadcast_if_small
from claimsift.operators.lottery import (
    FIRST_SAMPLE_KEY,
    SAMPLE_KEY,
    RandomSampler,
    Quota,
    lottery,
)
from claimsift.operators.ordering import RANGE_BUCKET, with_row_number, top_k
from claimsift.runtime.session import bucket_bits
from claimsift.schemas import (
    CLASS_SIZE,
    EVAL,
    LABEL,
    POOL,
    SEED,
    TRAIN,
    Key,
    key_columns,
)

TRAIN_SHARE = 0.70
EVAL_SHARE_OF_REST = 0.50


def sample_exact(df: DataFrame, n: int, key: Key = "id", seed: int = SEED) -> DataFrame:
    """Sample exactly ``n`` rows without replacement. Raises ``ValueError`` if there are fewer."""
    with lottery(df, key, seed, "sample") as sampler:
        if not 0 <= n <= sampler.size():
            raise ValueError(f"cannot draw {n} of {sampler.size()} rows")
        return sampler.draw([Quota(n)])


def balanced_sample(
    df: DataFrame,
    label: str = LABEL,
    key: Key = "id",
    n_per_class: int | None = CLASS_SIZE,
    classes: Sequence[Hashable] = (1, 0),
    seed: int = SEED,
    shrink: bool = False,
) -> DataFrame:
    """Sample exactly ``n_per_class`` rows per class, or as many as the smallest class has if that is ``None``.

    Raises ``ValueError`` if a class is missing. Also raises if a class is too small, unless ``shrink`` is set, in
    which case every class is downsampled to the size of the smallest.
    """
    with lottery(
        df.where(col(label).isin(*classes)), key, seed, "sample", strata=label
    ) as sampler:
        return sampler.draw(_equal_quotas(sampler, label, classes, n_per_class, shrink))


def balanced_split(
    df: DataFrame,
    key: Key = "id",
    n_per_class: int | None = CLASS_SIZE,
    train: float = TRAIN_SHARE,
    eval_of_rest: float = EVAL_SHARE_OF_REST,
    seed: int = SEED,
    shrink: bool = False,
) -> DataFrame:
    """Take a ``balanced_sample`` by silver label and split it like ``three_way_split``, in one pass over the rows."""
    _validate_fractions(train, eval_of_rest)
    with lottery(
        df.where(col(LABEL).isin(1, 0)), key, seed, "sample", strata=LABEL
    ) as sampler:
        split_sampler = sampler.among_drawn(
            _equal_quotas(sampler, LABEL, (1, 0), n_per_class, shrink), "split"
        )
        return _assign_splits(split_sampler, train, eval_of_rest).drop(FIRST_SAMPLE_KEY)


def sample_fraction(
    df: DataFrame, fraction: float, key: Key = "id", seed: int = SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounding the count half to even."""
    return (
        mark_sampled_rows(df, fraction, key, seed, out="_drawn")
        .where("_drawn")
        .drop("_drawn")
    )


def mark_sampled_rows(
    df: DataFrame,
    fraction: float,
    key: Key = "id",
    seed: int = SEED,
    out: str = "drawn",
) -> DataFrame:
    """Add the boolean column ``out``: true for the rows ``sample_fraction`` selects and false for the rest."""
    _validate_fractions(fraction)
    with lottery(df, key, seed, "fraction") as sampler:
        (is_sampled,) = sampler.winners([Quota(round(fraction * sampler.size()))])
        return sampler.tickets().withColumn(out, is_sampled).drop(SAMPLE_KEY)


def three_way_split(
    df: DataFrame,
    key: Key = "id",
    train: float = TRAIN_SHARE,
    eval_of_rest: float = EVAL_SHARE_OF_REST,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: the fraction ``train`` goes to train, ``eval_of_rest`` of the remainder to eval, the rest to pool.

    Sizes are exact, rounded half to even. The split is not stratified.
    """
    _validate_fractions(train, eval_of_rest)
    with lottery(df, key, seed, "split") as sampler:
        return _assign_splits(sampler, train, eval_of_rest)


def row_position(
    df: DataFrame, key: Key = "id", seed: int = SEED, within: Key = ()
) -> DataFrame:
    """Add ``row_position``: a contiguous, zero-based index in random order for each ``within`` group."""
    within = key_columns(within)
    with lottery(df, key, seed, "shuffle") as sampler:
        keyed_df = sampler.tickets()

    def bucket_by_leading_bits(input_df: DataFrame) -> DataFrame:
        """Bucket by the sample key's leading bits. Keys are uniform, so buckets are balanced over the whole table."""
        return input_df.withColumn(
            RANGE_BUCKET,
            shiftright(f"{SAMPLE_KEY}.number", 64 - bucket_bits(df.sparkSession)),
        )

    order = [f"{SAMPLE_KEY}.number", f"{SAMPLE_KEY}.tie_break"]
    ranked = with_row_number(
        keyed_df, within, order, "_rank", None if within else bucket_by_leading_bits
    )
    return ranked.withColumn("row_position", col("_rank") - 1).drop(SAMPLE_KEY, "_rank")


def shuffle_rows(df: DataFrame, key: Key = "id", seed: int = SEED) -> DataFrame:
    """Return all rows in random order, with their ``row_position``."""
    return row_position(df, key, seed).orderBy("row_position")


def stable_split(
    df: DataFrame,
    key: Key = "id",
    train: float = TRAIN_SHARE,
    eval_of_rest: float = EVAL_SHARE_OF_REST,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` by hashing the key and seed. Sizes are approximate, but stable assignments suit streaming."""
    _validate_fractions(train, eval_of_rest)
    uniform = random_uniform(seed, "stable split", *key_columns(key))
    return df.withColumn(
        "split",
        _split_name(uniform < train, uniform < train + (1 - train) * eval_of_rest),
    )


def thin_larger_class(
    df: DataFrame, label: str = LABEL, key: Key = "id", seed: int = SEED
) -> DataFrame:
    """Add ``kept`` for undersampling 0/1 labels: true for all minority-class rows and about as many majority rows."""
    is_green = col(label) == 1
    n_green, n_other = df.agg(count_if(is_green), count_if(~is_green)).first()
    sampling_rate = try_divide(
        lit(min(n_green, n_other)), when(is_green, n_green).otherwise(n_other)
    )
    return df.withColumn(
        "kept", random_uniform(seed, "thin", *key_columns(key)) < sampling_rate
    )


def sample_distinct(
    df: DataFrame,
    label: str = LABEL,
    key: Key = "id",
    n_per_class: int = CLASS_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``n_per_class`` distinct rows from each of the classes 0 and 1; duplicates add no sampling weight.

    Sampling an earlier sample together with new rows gives the same result as sampling all rows at once.
    """
    key = key_columns(key)
    candidates = df.where(col(label).isin(0, 1)).select(*key, label).distinct()
    sampled_keys = top_k(
        candidates,
        [label],
        [random_bits(seed, "distinct sample", *key), *key],
        n_per_class,
        "_rank",
    )
    return one_per_key(df, key).join(
        broadcast_if_small(sampled_keys.select(*key), 2 * n_per_class), key, "left_semi"
    )


def _equal_quotas(
    sampler: RandomSampler,
    label: str,
    classes: Sequence[Hashable],
    n_per_class: int | None,
    shrink: bool,
) -> list[Quota]:
    minority_class = min(classes, key=sampler.size)
    available = sampler.size(minority_class)
    if available == 0:
        raise ValueError(f"no row has {label} = {minority_class}")
    n = (
        available
        if n_per_class is None or (shrink and n_per_class > available)
        else n_per_class
    )
    if not 0 <= n <= available:
        raise ValueError(
            f"cannot draw {n} of the {available} rows with {label} = {minority_class}"
        )
    return [Quota(n, value) for value in classes]


def _assign_splits(
    sampler: RandomSampler, train: float, eval_of_rest: float
) -> DataFrame:
    n_train = round(train * sampler.size())
    n_eval = round(eval_of_rest * (sampler.size() - n_train))
    split = _split_name(*sampler.winners([Quota(n_train), Quota(n_train + n_eval)]))
    return sampler.tickets().withColumn("split", split).drop(SAMPLE_KEY)


def _split_name(in_train: Column, in_train_or_eval: Column) -> Column:
    return when(in_train, TRAIN).when(in_train_or_eval, EVAL).otherwise(POOL)


def _validate_fractions(*fractions: float) -> None:
    for value in fractions:
        if not 0 <= value <= 1:
            raise ValueError(f"a fraction must be from 0 to 1, not {value}")
