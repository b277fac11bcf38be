"""Tests for the physical plan properties that let queries scale to a very large corpus."""

import re

import pytest

from claimsift.operators.embedding import find_unencoded_claims
from claimsift.queries import corpus, judging, review, runs, sampling, vectors
from claimsift.runtime.session import repartition_if_small, session_settings
from claimsift.sources.tables import read_table
from tests.helpers import executed_plan, metric_values


@pytest.fixture
def plan_of(spark, sample_tables):
    """Yield a function returning a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, settings):
        yield lambda query: executed_plan(query(spark, sample_tables))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (vectors.score_with_saved_model, 0),
        (sampling.three_way_split, 1),
        (review.next_review_batch, 2),
        (judging.attach_latest_results, 3),
        (review.top_uncertain_per_applicant, 3),
        (corpus.class_counts_by_applicant, 4),
        (runs.metrics_by_applicant, 4),
    ],
)
def test_reports_prune_text_avoid_costly_operators_and_limit_shuffles(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert "text:string" not in plan
    assert not re.search("Python|Cartesian|NestedLoop|Exchange SinglePartition", plan)
    assert len(re.findall(r"- Exchange ", plan)) == shuffles


def test_split_and_score_filters_are_pushed_down(plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: \[(.*?)\]", plan_of(review.uncertainty_quantiles)
    )
    assert (
        "EqualTo(split,pool_unlabeled)" in pushed_filters
        and "LessThanOrEqual(p_green,1.0)" in pushed_filters
    )


def test_ranking_partitions_window_by_slice_and_deduplicates_once(plan_of):
    plan = plan_of(review.rank_pool_by_uncertainty)
    assert re.search(r"windowspecdefinition\(run_id#\d+L, _slice#", plan)
    assert plan.count("FileScan") == 1


def count_shuffled_text_rows(df):
    return sum(
        metric_values(df, r"Exchange .*\b(text|first)#", "shuffleRecordsWritten")
    )


def test_numbering_corpus_with_duplicates_shuffles_text_once(spark, sample_tables):
    n_rows = read_table(spark, sample_tables, "patent_claims").count()
    assert (
        n_rows
        <= count_shuffled_text_rows(sampling.shuffle_and_number(spark, sample_tables))
        < 1.1 * n_rows
    )


@pytest.mark.parametrize("saved", ["false", "id % 5 = 0", "id % 5 > 0"])
def test_only_duplicate_claims_are_shuffled_before_encoding(
    spark, sample_tables, saved
):
    claims = read_table(spark, sample_tables, "patent_claims").select("id", "text")
    pending, n_pending = find_unencoded_claims(claims, claims.where(saved).select("id"))
    assert (
        pending.count()
        == n_pending
        == claims.where(f"NOT ({saved})").distinct().count()
    )
    assert 0 < count_shuffled_text_rows(pending) < 0.05 * n_pending


def test_only_small_tables_are_repartitioned_to_default_parallelism(spark):
    small_df = spark.range(1_000, numPartitions=1)
    large_df = spark.range(10**10)
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large_df) is large_df
