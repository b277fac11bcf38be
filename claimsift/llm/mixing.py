"""Mix sources to target weights using Poisson sampling, with DataFrame functions only.

A source's repetition rate is its share of the budget divided by its size. Each of its documents is replicated a
Poisson-distributed number of times with that mean, which handles both downsampling and upsampling. All randomness is
derived from row hashes, so the mixture and its order are deterministic across retries and partitionings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    create_map,
    floor,
    greatest,
    length,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from claimsift.functions.columns import with_optimizer_barrier
from claimsift.functions.draws import random_bits, random_uniform
from claimsift.llm.columns import column, let, hash_join_key, sanitize_text
from claimsift.operators.copies import COPY_NO, N_COPIES, expand_copies
from claimsift.operators.joins import BROADCAST_ROWS, attach_results
from claimsift.runtime.session import shuffle_partitions
from claimsift.runtime.workspace import stored
from claimsift.schemas import SEED

# Maps a source's name and size to its weight. Weights are relative, so they need not sum to one.
type Weighting = Callable[[Column, Column], Column]

# Counts further than this from the mean have a probability below 2 ** -53, the resolution of a uniform sample.
_DEVIATIONS, _MARGIN = 9, 16
_ADDED = ("repetition_rate", COPY_NO, "shuffle_key")


def fixed_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Weight sources by name, defaulting to ``others``. The key ``None`` sets the weight of the null source."""
    if not all(0 <= weight < math.inf for weight in [*weights.values(), others]):
        raise ValueError("weights must be finite and not negative")
    entries = [
        part
        for name, weight in weights.items()
        if name is not None
        for part in (name, float(weight))
    ]

    def get_weight(source: Column, _size: Column) -> Column:
        weight_map = create_map(*map(lit, entries)).cast("map<string, double>")
        source_weight = when(source.isNull(), weights.get(None)).otherwise(
            try_element_at(weight_map, source)
        )
        return coalesce(source_weight, lit(float(others)))

    return get_weight


def tempered_weights(exponent: float = 0.5) -> Weighting:
    """Weight sources by ``size ** exponent``: 1 keeps the corpus proportions, and 0 weights all sources equally."""
    return lambda _source, size: F.pow(size, exponent)


def compute_repetition_rates(
    docs: DataFrame,
    weighting: Weighting,
    budget: float | None = None,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return one row per source with its ``size``, its ``target_share`` of the mixture and its ``repetition_rate``.

    ``size`` measures a document, by default in characters of ``text``; pass a token count, or ``lit(1)`` to mix by
    document count. ``budget`` is the mixture size and defaults to the corpus size. A source of size 0 gets no share.
    """
    if budget is not None and not 0 <= budget < math.inf:
        raise ValueError(f"the budget must be finite and not negative, not {budget}")
    doc_size = length(sanitize_text("text")) if size is None else size
    by_source = docs.groupBy(column(source).cast("string").alias("source"))
    sizes = stored(
        by_source.agg(F.sum(greatest(doc_size.cast("bigint"), lit(0))).alias("size"))
    )
    weight = when(col("size") > 0, weighting(col("source"), col("size")))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    share = coalesce(try_divide(weight, lit(total_weight or 0.0)), lit(0.0))
    rate = try_divide(
        share * float((total_size or 0) if budget is None else budget), "size"
    )
    return sizes.withColumns(
        {"target_share": share, "repetition_rate": coalesce(rate, lit(0.0))}
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float | None = None,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
    seed: int = SEED,
    annotate: bool = True,
) -> DataFrame:
    """Resample the documents to the target weights and return them in a global random order.

    ``annotate`` adds ``repetition_rate``, a zero-based ``copy_no``, and the ``shuffle_key`` that orders the rows.
    These overwrite existing columns of the same names; without ``annotate``, all columns are unchanged.

    Target shares are met in expectation; see ``compute_repetition_rates``. Null is treated as a regular source, and
    null or empty texts are sampled at their source's rate. Rows with the same key (even null) and source get the same
    number of copies. An empty input or all-zero weights produce no rows. Documents are shuffled once, never by source.
    """
    rates = compute_repetition_rates(docs, weighting, budget, source, size)
    n_sources, max_rate = rates.agg(F.count("*"), F.max("repetition_rate")).first()
    lookup = rates.select(
        hash_join_key(col("source")).alias("source_key"), "repetition_rate"
    )
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        hash_join_key(column(source).cast("string")).alias("source_key"),
    )
    if n_sources <= BROADCAST_ROWS:
        joined = keyed_docs.join(broadcast(lookup), "source_key")
    else:
        joined = attach_results(keyed_docs, lookup, "source_key")

    key_cols = [col("doc")[key], "source_key"]
    n_copies = poisson_quantile(
        col("repetition_rate"), random_uniform(seed, "replicate", *key_cols)
    )
    max_rate = max_rate or 0.0
    max_copies = math.ceil(max_rate + _DEVIATIONS * math.sqrt(max_rate)) + _MARGIN + 1
    copies = expand_copies(
        joined.withColumn(N_COPIES, with_optimizer_barrier(n_copies)).where(
            col(N_COPIES) > 0
        ),
        max_copies,
    )
    shuffled = shuffle_mixture(copies, col("doc")[key], col("source_key"), seed)
    if not annotate:
        return shuffled.select("doc.*")
    return shuffled.withColumn("doc", col("doc").dropFields(*_ADDED)).select(
        "doc.*", *_ADDED
    )


def shuffle_mixture(
    copies: DataFrame, key: Column, source_key: Column, seed: int = SEED
) -> DataFrame:
    """Add and sort by ``shuffle_key``, derived from each copy's key, its source's ``hash_join_key`` and ``copy_no``."""
    # The keys are uniform, so equal-width ranges give balanced partitions without a pass to sample range boundaries.
    n_partitions = shuffle_partitions(copies.sparkSession)
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + 2**31) * n_partitions, 32
    ).cast("int")
    return (
        copies.withColumn(
            "shuffle_key", random_bits(seed, "mixture order", key, source_key, COPY_NO)
        )
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("shuffle_key")
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    Probabilities are computed relative to that of the lowest plausible count, which avoids underflow for any mean.
    """
    spread = _DEVIATIONS * sqrt(mean)
    min_count = greatest(floor(mean - spread), lit(0))
    counts = sequence(min_count, ceil(mean + spread) + _MARGIN)

    def make_state(term: Column, total: Column, count: Column) -> Column:
        return struct(term.alias("term"), total.alias("total"), count.alias("count"))

    def accumulate_until(limit: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["term"]
            return when(total > limit, acc).otherwise(
                make_state(acc["term"] * mean / (count + 1), total, count + 1)
            )

        return aggregate(counts, make_state(lit(1.0), lit(0.0), min_count), add_term)

    return let(
        probability * accumulate_until(lit(math.inf))["total"], accumulate_until
    )["count"]
