"""Exact-size random sampling without a global sort.

Each row gets a sample key: a hash of the seed, its key columns and its copy number. Sampling n rows means keeping the
n smallest sample keys, which only requires the n-th smallest as a threshold. That is computed from the key columns
alone. The full rows then go through a simple filter, and in tables with text only the duplicate rows are shuffled.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from claimsift.functions.columns import quoted
from claimsift.functions.draws import random_bits
from claimsift.operators.copies import (
    COPY_NO,
    N_COPIES,
    deduplicate_with_counts,
    expand_copies,
)
from claimsift.operators.joins import prefilter_by_keys, split_by_duplicate_keys
from claimsift.runtime.workspace import cached, checkpoint
from claimsift.schemas import Key, key_columns

SAMPLE_KEY = "_ticket"
FIRST_SAMPLE_KEY = "_first_ticket"
GLOBAL_STRATUM = 0

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_BAND_SIGMAS = 10
_LARGE_FRACTION = 0.5


class Quota(NamedTuple):
    """A request for the ``n`` rows with the smallest sample keys in one stratum."""

    n: int
    stratum: Hashable = GLOBAL_STRATUM


class _StrataStats(NamedTuple):
    """Row counts per stratum, the size of the largest duplicate group, and the number of duplicated keys."""

    sizes: Mapping[Hashable, int]
    most_copies: int = 1
    n_repeated: int = 0


class RandomSampler:
    """Sampler for one DataFrame and purpose. Create it with ``lottery``; results stay valid after the context exits."""

    def __init__(
        self,
        df: DataFrame,
        key: list[str],
        stratum: Column,
        key_counts: DataFrame,
        stats: _StrataStats,
        seed: int,
        purpose: str,
    ) -> None:
        self._df = df
        self._key = key
        self._stratum = stratum
        self._counted = key_counts
        self._seed = seed
        self._sizes, self._most_copies, self._n_repeated = stats
        # Hashing skips nulls, so include a null indicator for each key column.
        hash_inputs = [
            *map(quoted, key),
            *(isnull(quoted(name)) for name in key),
            COPY_NO,
        ]
        # A single 64-bit hash would collide across billions of rows, and a threshold cannot separate ties.
        self._ticket = struct(
            random_bits(seed, purpose, *hash_inputs).alias("number"),
            random_bits(seed, f"{purpose}:tie", *hash_inputs).alias("tie_break"),
        )

    def size(self, stratum: Hashable = GLOBAL_STRATUM) -> int:
        return self._sizes.get(stratum, 0)

    def tickets(self) -> DataFrame:
        """Return every row with its sample key."""
        if self._most_copies == 1:
            return self._as_only_copies(self._df)
        if all(
            isinstance(field.dataType, NumericType | BooleanType)
            for field in self._df.schema
        ):
            return self._with_copies_numbered(self._df)
        duplicate_keys = checkpoint(self._counted.where(col(N_COPIES) > 1))
        unique_df, remaining_df = split_by_duplicate_keys(
            self._df, duplicate_keys, self._key, self._n_repeated
        )
        return self._as_only_copies(unique_df).unionByName(
            self._with_copies_numbered(remaining_df)
        )

    def winners(self, quotas: Sequence[Quota]) -> list[Column]:
        """Return one predicate per quota that selects exactly its rows from ``tickets()``."""
        thresholds = self._last_tickets(
            [quota for quota in quotas if 0 < quota.n < self.size(quota.stratum)]
        )
        return [
            (self._stratum == quota.stratum) & self._up_to(quota, thresholds)
            for quota in quotas
        ]

    def draw(self, quotas: Sequence[Quota]) -> DataFrame:
        """Return the rows sampled for the given quotas."""
        sampled_df, _ = self._drawn(quotas)
        return sampled_df.drop(SAMPLE_KEY)

    def among_drawn(self, quotas: Sequence[Quota], purpose: str) -> RandomSampler:
        """Return a new sampler over the rows sampled for ``quotas``, for use within the same context.

        The row count is known and ``FIRST_SAMPLE_KEY`` is unique, so the rows are neither materialized nor counted.
        """
        sampled_df, sampled_keys = (
            df.withColumnRenamed(SAMPLE_KEY, FIRST_SAMPLE_KEY)
            for df in self._drawn(quotas)
        )
        key_counts = sampled_keys.withColumns(
            {N_COPIES: lit(1).cast("bigint"), "_stratum": _global_stratum()}
        )
        stats = _StrataStats({GLOBAL_STRATUM: sum(quota.n for quota in quotas)})
        return RandomSampler(
            sampled_df,
            [FIRST_SAMPLE_KEY],
            _global_stratum(),
            key_counts,
            stats,
            self._seed,
            purpose,
        )

    def _drawn(self, quotas: Sequence[Quota]) -> tuple[DataFrame, DataFrame]:
        """Return the sampled rows and a key-only projection of them, both including the sample key."""
        is_sampled = reduce(operator.or_, self.winners(quotas))
        n_sampled = sum(quota.n for quota in quotas)
        sampled_keys = (
            self._unfold(self._counted)
            .where(is_sampled)
            .select(*map(quoted, self._key), SAMPLE_KEY)
        )
        if n_sampled > _LARGE_FRACTION * sum(self._sizes.values()):
            return self.tickets().where(is_sampled), sampled_keys
        if self._most_copies == 1:
            # Rebalance, or the sampled rows would be spread thinly across all input partitions.
            return self.tickets().where(is_sampled).hint("rebalance"), sampled_keys
        # Numbering duplicates requires a shuffle, so prefilter to rows with a sampled key.
        sampled_keys = checkpoint(sampled_keys)
        candidates = prefilter_by_keys(self._df, sampled_keys, self._key, n_sampled)
        return self._with_copies_numbered(candidates).where(is_sampled), sampled_keys

    def _as_only_copies(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(COPY_NO, lit(0).cast("bigint"))
            .withColumn(SAMPLE_KEY, self._ticket)
            .drop(COPY_NO)
        )

    def _with_copies_numbered(self, df: DataFrame) -> DataFrame:
        return self._unfold(deduplicate_with_counts(df, self._key, verify=True))

    def _unfold(self, counts_df: DataFrame) -> DataFrame:
        return (
            expand_copies(counts_df, self._most_copies)
            .withColumn(SAMPLE_KEY, self._ticket)
            .drop(COPY_NO)
        )

    @staticmethod
    def _up_to(quota: Quota, thresholds: Mapping[Quota, Row]) -> Column:
        if quota not in thresholds:
            return lit(quota.n > 0)
        fields = [
            lit(value).cast("bigint").alias(name)
            for name, value in thresholds[quota].asDict().items()
        ]
        return col(SAMPLE_KEY) <= struct(*fields)

    def _last_tickets(self, quotas: Sequence[Quota]) -> dict[Quota, Row]:
        """Find the n-th smallest sample key for each quota in a single pass.

        Sample keys are uniform, so the threshold lies in a narrow band around n / size. Keys below the band are only
        counted. Only those inside it, at most about ten times the square root of the size, are sorted.
        """
        if not quotas:
            return {}
        bands = array(*(self._band(index, quota) for index, quota in enumerate(quotas)))
        hash_value = col(SAMPLE_KEY)["number"]
        band = col("_band")
        rank_window = Window.partitionBy("index").orderBy(asc_nulls_first(SAMPLE_KEY))
        threshold_rows = (
            self._unfold(self._counted)
            .withColumn("_band", explode(bands))
            .where((col("_stratum") == band["stratum"]) & (hash_value <= band["high"]))
            .groupBy(
                band["index"].alias("index"),
                band["n"].alias("n"),
                when(hash_value >= band["low"], col(SAMPLE_KEY)).alias(SAMPLE_KEY),
            )
            .count()
            .withColumn("rank", F.sum("count").over(rank_window))
            .where((col("rank") == col("n")) & col(SAMPLE_KEY).isNotNull())
            .collect()
        )
        if len(threshold_rows) != len(quotas):
            raise RuntimeError(
                "the draw does not add up; its input must not change while it is read"
            )
        return {quotas[row["index"]]: row[SAMPLE_KEY] for row in threshold_rows}

    def _band(self, index: int, quota: Quota) -> Column:
        """Return the hash range containing the threshold. By Bernstein's inequality, P(miss) is below 1e-21."""
        size = self.size(quota.stratum)
        margin = (
            _BAND_SIGMAS * math.sqrt(quota.n * (1 - quota.n / size))
            + 2 * _BAND_SIGMAS**2
        )
        low, high = (
            _LOWEST + int(2**64 * rank / size)
            for rank in (quota.n - margin, quota.n + margin)
        )
        field_values = {
            "index": index,
            "n": quota.n,
            "low": max(low, _LOWEST),
            "high": min(high, _HIGHEST),
        }
        fields = [
            lit(value).cast("bigint").alias(name)
            for name, value in field_values.items()
        ]
        return struct(lit(quota.stratum).alias("stratum"), *fields)


@contextmanager
def lottery(
    df: DataFrame, key: Key, seed: int, purpose: str, strata: str | None = None
) -> Iterator[RandomSampler]:
    """Yield a sampler for ``df``. Rows with the same ``key`` must be exact duplicates, or sampling fails.

    ``strata`` names a low-cardinality column, such as a class label, to stratify by.
    """
    key = key_columns(key)
    stratum = col(quoted(strata)) if strata else _global_stratum()
    keys_df = df.select(*map(quoted, dict.fromkeys([*key, strata] if strata else key)))
    with cached(
        deduplicate_with_counts(keys_df, key, verify=True).withColumn(
            "_stratum", stratum
        )
    ) as key_counts:
        yield RandomSampler(
            df,
            key,
            stratum,
            key_counts,
            _collect_strata_stats(key_counts),
            seed,
            purpose,
        )


def _collect_strata_stats(key_counts: DataFrame) -> _StrataStats:
    aggs = [F.sum(N_COPIES), F.max(N_COPIES), count_if(col(N_COPIES) > 1)]
    strata = key_counts.groupBy("_stratum").agg(*aggs).collect()
    return _StrataStats(
        sizes={value: n_rows for value, n_rows, _, _ in strata},
        most_copies=max((max_copies for _, _, max_copies, _ in strata), default=1),
        n_repeated=sum(n_repeated for *_, n_repeated in strata),
    )


def _global_stratum() -> Column:
    return lit(GLOBAL_STRATUM).cast("int")
