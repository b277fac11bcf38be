import math
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, format_string, when

from claimsift.operators import joins, lottery, sampling
from claimsift.operators.lottery import SAMPLE_KEY, Quota
from claimsift.queries import sampling as queries
from claimsift.queries.shared_sql import CLAIMS, LABELLED_ROWS
from claimsift.runtime.session import session_settings
from claimsift.schemas import EVAL, LABEL, POOL, TRAIN
from tests.helpers import row_multiset, executed_plan, sql_rows


def claims(spark, n, hot=0):
    """Build claims with IDs 0 to n - 1, a fifth of them labelled green, plus ``hot`` duplicates of claim 1."""
    ids = spark.range(n + hot, numPartitions=3).select(
        when(col("id") < n, col("id")).otherwise(1).alias("id")
    )
    return ids.withColumns(
        {
            "text": format_string("claim %d", "id"),
            LABEL: (col("id") % 5 == 0).cast("int"),
        }
    )


def assert_proportional(sample, population, predicate):
    expected = sum(map(predicate, population)) * len(sample) / len(population)
    assert abs(sum(map(predicate, sample)) - expected) <= 3 * math.sqrt(len(sample))


def assert_unbiased_sample(sample, population):
    """Assert that the sample is a subset of the population, with no bias towards low IDs or the most frequent row."""
    assert Counter(sample) <= Counter(population)
    median = np.median([row[0] for row in population])
    most_frequent = Counter(population).most_common(1)[0][0]
    assert_proportional(sample, population, lambda row: row[0] <= median)
    assert_proportional(sample, population, lambda row: row == most_frequent)


def test_sample_matches_first_n_rows_of_full_sort(spark):
    with lottery.lottery(
        claims(spark, 30_000, hot=15_000), "id", 42, "test"
    ) as sampler:
        sizes = [0, 1, 2, 777, 22_500, 44_999, 45_000]
        flags = sampler.winners([Quota(n) for n in sizes])
        sorted_flags = np.array(
            sampler.tickets().orderBy(SAMPLE_KEY).select(*flags).collect()
        )
    assert (sorted_flags == (np.arange(45_000)[:, None] < sizes)).all()


@pytest.mark.parametrize(
    "operator",
    [
        partial(sampling.sample_exact, n=120),
        partial(sampling.balanced_sample, n_per_class=40),
        partial(sampling.balanced_split, n_per_class=40),
        partial(sampling.sample_fraction, fraction=0.3),
        partial(sampling.sample_distinct, n_per_class=40),
        partial(sampling.three_way_split),
        partial(sampling.row_position),
        partial(sampling.stable_split),
        partial(sampling.thin_larger_class),
    ],
    ids=lambda operator: operator.func.__name__,
)
def test_sampling_depends_on_seed_not_partitioning_or_row_order(spark, operator):
    df = claims(spark, 400, hot=200)
    baseline = row_multiset(operator(df))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            row_multiset(operator(df.repartition(7).sortWithinPartitions(desc("text"))))
            == baseline
        )
    assert row_multiset(operator(df, seed=43)) != baseline


@pytest.mark.parametrize(("bitmap_bits", "broadcasts"), [(7, True), (6, False)])
def test_sample_is_unchanged_at_or_above_bitmap_capacity(
    spark, monkeypatch, bitmap_bits, broadcasts
):
    df = claims(spark, 400, hot=200)
    expected = row_multiset(sampling.balanced_sample(df, n_per_class=50))
    monkeypatch.setattr(joins, "BITMAP_BITS", bitmap_bits)
    sample_df = sampling.balanced_sample(df, n_per_class=50)
    assert ("Broadcast" in executed_plan(sample_df)) == broadcasts
    assert row_multiset(sample_df) == expected


@pytest.mark.parametrize("hot", [0, 200])
def test_balanced_split_assigns_splits_to_balanced_sample(spark, hot):
    df = claims(spark, 400, hot)
    split = sampling.balanced_split(df, n_per_class=50)
    assert row_multiset(split.drop("split")) == row_multiset(
        sampling.balanced_sample(df, n_per_class=50)
    )
    assert row_multiset(split.select("split")) == {
        (TRAIN,): 70,
        (EVAL,): 15,
        (POOL,): 15,
    }


def test_split_avoids_shuffle_for_unique_keys(spark):
    assert "Exchange" not in executed_plan(sampling.three_way_split(claims(spark, 400)))


@pytest.mark.parametrize(
    ("n", "sizes"),
    [(0, [0, 0, 0]), (1, [1, 0, 0]), (5, [4, 0, 1]), (10, [7, 2, 1]), (15, [10, 2, 3])],
)
def test_split_sizes_round_half_to_even(spark, n, sizes):
    counts = Counter(
        row.split for row in sampling.three_way_split(claims(spark, n)).collect()
    )
    assert [counts[TRAIN], counts[EVAL], counts[POOL]] == sizes


def test_sampling_supports_composite_keys_with_nulls(spark):
    rows = [("a", None), (None, "a"), ("a", "b"), ("a", "b"), (None, None)]
    df = spark.createDataFrame(rows, "id string, text string")
    for n in range(1, 5):
        sample = row_multiset(sampling.sample_exact(df, n, key=["id", "text"]))
        assert sample.total() == n and sample <= row_multiset(df)


@pytest.mark.parametrize(
    "draw", [sampling.three_way_split, partial(sampling.sample_exact, n=5)]
)
def test_sampling_rejects_conflicting_rows_with_same_key(spark, draw):
    with pytest.raises(PySparkException, match="--key"):
        draw(claims(spark, 30).withColumn("id", col("id") % 10)).collect()


def test_rejects_invalid_sample_requests(spark):
    df = claims(spark, 50)
    with pytest.raises(ValueError, match="51 of 50"):
        sampling.sample_exact(df, 51)
    with pytest.raises(ValueError, match="11 of the 10"):
        sampling.balanced_sample(df, n_per_class=11)
    with pytest.raises(ValueError, match="no row has is_green_silver = 1"):
        sampling.balanced_sample(df.where(col(LABEL) == 0), n_per_class=None)
    for fraction in (-0.1, 1.1, math.nan):
        with pytest.raises(ValueError, match="from 0 to 1"):
            sampling.sample_fraction(df, fraction)


def test_shuffled_rows_are_ordered_by_row_position(spark):
    shuffled = sampling.shuffle_rows(claims(spark, 200, hot=100))
    assert [row.row_position for row in shuffled.collect()] == list(range(300))


def test_positions_within_groups(spark):
    numbered = sampling.row_position(claims(spark, 500, hot=250), within=LABEL)
    assert row_multiset(numbered.select(LABEL, "row_position")) == Counter(
        (label, position)
        for label, size in [(1, 100), (0, 650)]
        for position in range(size)
    )


def test_downsampling_keeps_all_rows_if_balanced_and_none_if_single_class(spark):
    df = spark.range(100).withColumn(LABEL, col("id") % 2)
    assert sampling.thin_larger_class(df).where("kept").count() == 100
    assert (
        sampling.thin_larger_class(df.where(col(LABEL) == 1)).where("not kept").count()
        == 50
    )


def test_exact_size_sample(spark, tables):
    corpus = sql_rows(tables, "SELECT id, applicant_id, text FROM patent_claims")
    sample = queries.exact_size_sample(spark, tables).collect()
    assert len(sample) == min(25_000, len(corpus) // 2)
    assert_unbiased_sample(sample, corpus)


def test_balance_whole_corpus(spark, tables):
    corpus = sql_rows(tables, f"SELECT id, text, is_green_silver FROM {LABELLED_ROWS}")
    sample = queries.balance_whole_corpus(spark, tables).collect()
    n_minority = min(Counter(row[2] for row in corpus).values())
    assert Counter(row[2] for row in sample) == {0: n_minority, 1: n_minority}
    for label in (0, 1):
        assert_unbiased_sample(
            [row for row in sample if row[2] == label],
            [row for row in corpus if row[2] == label],
        )


def test_shuffle_and_number(spark, tables):
    corpus = sql_rows(tables, "SELECT id, text FROM patent_claims")
    rows = sorted(
        queries.shuffle_and_number(spark, tables).collect(),
        key=lambda row: row.row_position,
    )
    assert Counter(row[:2] for row in rows) == Counter(corpus)
    assert [row.row_position for row in rows] == list(range(len(corpus)))
    correlation = np.corrcoef(
        pd.Series([row.id for row in rows]).rank(), range(len(rows))
    )[0, 1]
    assert abs(correlation) < 5 / math.sqrt(len(rows))


def test_fraction_and_remainder(spark, tables):
    corpus = sql_rows(tables, "SELECT id FROM patent_claims")
    rows = queries.fraction_and_remainder(spark, tables).collect()
    sample = [row[:1] for row in rows if row.drawn]
    assert Counter(row[:1] for row in rows) == Counter(corpus)
    assert len(sample) == round(0.7 * len(corpus))
    assert_unbiased_sample(sample, corpus)


def test_three_way_split(spark, tables):
    corpus = sql_rows(tables, f"SELECT id, is_green_silver FROM {LABELLED_ROWS}")
    rows = queries.three_way_split(spark, tables).collect()
    assert Counter(row[:2] for row in rows) == Counter(corpus)
    n_train = round(0.7 * len(corpus))
    n_eval = round((len(corpus) - n_train) / 2)
    for split, size in [
        (TRAIN, n_train),
        (EVAL, n_eval),
        (POOL, len(corpus) - n_train - n_eval),
    ]:
        split_rows = [row[:2] for row in rows if row.split == split]
        assert len(split_rows) == size
        assert_unbiased_sample(split_rows, corpus)
        assert_proportional(split_rows, corpus, lambda row: row[1] == 1)


def test_approximate_balanced_sample(spark, tables):
    corpus = sql_rows(tables, f"SELECT id, is_green_silver FROM {CLAIMS}")
    rows = queries.approximate_balanced_sample(spark, tables).collect()
    assert Counter(row[:2] for row in rows) == Counter(corpus)
    (majority_label, _), (minority_label, n_minority) = Counter(
        label for _, label in corpus
    ).most_common()
    sampled_counts = Counter(row[LABEL] for row in rows if row.kept)
    assert sampled_counts[minority_label] == n_minority
    assert abs(sampled_counts[majority_label] - n_minority) <= 5 * math.sqrt(n_minority)
