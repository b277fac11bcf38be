"""Tests that core operators stay exact and balance work across tasks when a hot key has at least a third of rows."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    spark_partition_id,
    when,
)

from claimsift.operators import embedding, joins, scores
from claimsift.operators.copies import COPY_NO, deduplicate_with_counts, expand_copies
from claimsift.operators.ordering import (
    RANGE_BUCKET,
    make_range_bucketizer,
    with_row_number,
    running_minima,
    running_sums,
    top_k,
)
from claimsift.queries.runs import run_prediction_changes
from claimsift.queries.runs_sql import RUN_PREDICTION_CHANGES
from claimsift.queries.vectors import compare_saved_models
from claimsift.queries.vectors_sql import COMPARE_SAVED_MODELS
from claimsift.queries.working_set import extend_pool, relabel_working_set
from claimsift.queries.working_set_sql import EXTEND_POOL, RELABEL_WORKING_SET
from claimsift.runtime.session import session_settings
from tests.helpers import (
    assert_matches_sql,
    row_multiset,
    executed_plan,
    collect_sorted,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCASTS_OR_AQE = NO_BROADCASTS | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "40",
}


def largest_share(df, group_col):
    sizes = [
        row["count"]
        for row in df.select(group_col.alias("group"))
        .groupBy("group")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def tied_rows():
    rng = random.Random(1)
    groups = [
        rng.choice(["hot", "hot", None, f"cold{rng.randrange(400)}"])
        for _ in range(3_000)
    ]
    return [
        (group, rng.choice([0.5, 0.5, rng.random()]), n, rng.randint(-50, 50))
        for n, group in enumerate(groups)
    ]


@pytest.fixture(scope="module")
def tied(spark, tied_rows):
    return spark.createDataFrame(
        tied_rows, "grp string, score double, id long, value long"
    )


@pytest.fixture
def hot_left(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(30_000, numPartitions=12).select(
        key.alias("key"), expr("md5(string(id)) AS text")
    )


def test_running_aggregates_match_full_sort(tied, tied_rows):
    expected = []
    for _, group in groupby(
        sorted(tied_rows, key=lambda row: (row[0] or "", *row[1:3])), lambda row: row[0]
    ):
        ids, values = zip(*(row[2:] for row in group), strict=True)
        expected += zip(
            ids,
            range(1, len(ids) + 1),
            accumulate(values),
            accumulate(values, min),
            strict=True,
        )
    partition_by = ["grp"]
    order_by = ["score", "id"]
    value_cols = {"result": col("value")}
    results = [
        with_row_number(tied, partition_by, order_by, "result"),
        running_sums(tied, partition_by, order_by, value_cols),
        running_minima(tied, partition_by, order_by, value_cols),
    ]
    for position, result in enumerate(results, start=1):
        assert collect_sorted(result.select("id", "result")) == sorted(
            (row[0], row[position]) for row in expected
        )


def test_prediction_changes_match_sql_above_max_runs_per_window(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(scores, "MAX_RUNS_PER_WINDOW", 2)
    assert_matches_sql(
        run_prediction_changes(spark, awkward_tables),
        awkward_tables,
        RUN_PREDICTION_CHANGES,
    )


def test_range_buckets_split_skewed_group_with_tied_scores(tied):
    assert (
        largest_share(
            make_range_bucketizer(tied, ["grp", "score", "id"])(tied), col(RANGE_BUCKET)
        )
        < 0.08
    )


def test_row_number_handles_empty_input(tied):
    assert with_row_number(tied.where("id < 0"), ["grp"], ["id"], "rank").count() == 0


def test_top_k_matches_with_and_without_window_group_limit(spark, tied):
    pushdown_df = top_k(tied, ["grp"], ["score", "id"], 20, "rank")
    assert "row_number(), 20, Partial" in executed_plan(pushdown_df)
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}
    ):
        assert row_multiset(
            top_k(tied, ["grp"], ["score", "id"], 20, "rank")
        ) == row_multiset(pushdown_df)


def test_expand_copies_distributes_large_group_across_partitions(spark):
    copy_counts = {1: 1, 2: 10_000, 3: 10_001, 4: 400_000}
    expanded_df = expand_copies(
        spark.createDataFrame(list(copy_counts.items()), "id long, n_copies long")
    )
    stats_df = expanded_df.groupBy("id").agg(
        count("*"), count_distinct(COPY_NO), F.min(COPY_NO), F.max(COPY_NO)
    )
    assert collect_sorted(stats_df) == [
        (key, n, n, 0, n - 1) for key, n in copy_counts.items()
    ]
    assert largest_share(expanded_df, spark_partition_id()) < 0.2


def test_deduplicate_then_expand_restores_original_rows(hot_left):
    keys = hot_left.select("key", (-col("key")).alias("other"))
    assert row_multiset(
        expand_copies(deduplicate_with_counts(keys, "key")).drop(COPY_NO)
    ) == row_multiset(keys)


@pytest.mark.parametrize(
    ("join", "how", "first_key"),
    [
        (joins.attach_results, "left", 0),
        (joins.restrict_rows, "left_semi", 0),
        (joins.exclude_rows, "left_anti", 1),
    ],
)
def test_salted_join_distributes_hot_key_across_partitions(
    spark, hot_left, monkeypatch, join, how, first_key
):
    right = spark.range(first_key, 30_000, 2).select(
        col("id").cast("int").alias("key"), "id"
    )
    expected = row_multiset(hot_left.join(right, "key", how))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    with session_settings(spark, NO_BROADCASTS_OR_AQE):
        salted = join(hot_left, right, "key")
        assert row_multiset(salted) == expected
        assert (
            largest_share(hot_left.join(right, "key", how), spark_partition_id()) > 0.33
        )
        assert largest_share(salted, spark_partition_id()) < 0.2


@pytest.mark.parametrize("limit", [3, 4])
def test_keys_are_broadcast_only_within_row_limit(spark, monkeypatch, limit):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, None), (3, "c")], "id long, text string"
    )
    keys_df = spark.createDataFrame([(1,), (1,), (2,), (9,)], "id long")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    monkeypatch.setattr(joins, "BITMAP_BITS", 1)
    expected = {
        joins.fetch_rows: [(1, "a"), (2, None)],
        joins.restrict_rows: [(1, "a"), (1, "a"), (2, None)],
        joins.exclude_rows: [(3, "c")],
    }
    with session_settings(spark, NO_BROADCASTS):
        for join, rows in expected.items():
            assert ("Broadcast" in executed_plan(join(df, keys_df, "id"))) == (
                limit == 4
            )
            assert collect_sorted(join(df, keys_df, "id")) == rows


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 100).select(col("id").cast("int"))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BITMAP_BITS", 14)
    candidates = row_multiset(joins.prefilter_by_keys(df, keys_df, "id", 500))
    assert row_multiset(keys_df) < candidates and candidates.total() < 2_500
    assert row_multiset(joins.fetch_rows(df, keys_df, "id")) == row_multiset(keys_df)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (extend_pool, EXTEND_POOL),
        (relabel_working_set, RELABEL_WORKING_SET),
        (compare_saved_models, COMPARE_SAVED_MODELS),
    ],
    ids=["extend_pool", "relabel_working_set", "compare_saved_models"],
)
def test_working_set_queries_match_sql_above_broadcast_limit(
    spark, sample_tables, monkeypatch, query, statement
):
    for module in (joins, embedding):
        monkeypatch.setattr(module, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BITMAP_BITS", 14)
    with session_settings(spark, NO_BROADCASTS):
        assert_matches_sql(query(spark, sample_tables), sample_tables, statement)


def test_union_all_resolves_columns_by_name_and_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert row_multiset(joins.union_all(df, df.select("b", "a"), df)) == Counter(
        {(1, 2): 3}
    )
