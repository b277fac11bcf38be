import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from claimsift.llm import exact_dedup
from claimsift.llm.digest_runs import find_duplicate_fingerprints
from claimsift.llm.exact_dedup import (
    DedupSettings,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from claimsift.llm.queries import exact_duplicate_groups
from claimsift.llm.queries_sql import EXACT_DUPLICATE_GROUPS_SQL
from claimsift.operators import joins
from tests.helpers import assert_matches_sql, executed_plan, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns


def test_exact_duplicate_groups(spark, sample_tables):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample_tables),
        sample_tables,
        EXACT_DUPLICATE_GROUPS_SQL,
    )


@pytest.mark.parametrize(
    "settings", [DedupSettings(), DedupSettings(2, 150), DedupSettings(4, 50)]
)
def test_matches_grouping_by_text_for_each_merge_tree_shape(spark, settings):
    rng = random.Random(10)
    texts = [
        f"text{rng.choice([' ', '  ', '\n', ' \t'])}{rng.choice([0, rng.randrange(600)])}"
        for _ in range(1_500)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " a", "a ", "A"]
    ids = rng.sample(range(-(10**12), 10**12), len(texts))
    groups = defaultdict(list)
    for doc_id, text in zip(ids, texts, strict=True):
        groups[
            sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    expected = [
        (n, min(group), len(group), n == min(group), digest)
        for digest, group in groups.items()
        for n in group
    ]
    assert collect_sorted(
        find_exact_duplicates(documents(spark, texts, ids), settings)
    ) == sorted(expected)


def test_runs_merge_in_logarithmic_steps_and_compare_full_fingerprints(spark):
    digest = bytes(range(32))
    fingerprints = [
        digest + bytes(16),
        digest + bytes(15) + b"\x01",
        digest + bytes(16),
        bytes(48),
        bytes(48),
    ]
    df = spark.createDataFrame(
        list(enumerate(fingerprints)) * 2, "doc_id long, fingerprint binary"
    )
    groups = find_duplicate_fingerprints(df, fan_in=2, entries_per_node=1)
    assert collect_sorted(groups) == [
        (fingerprints[3], 3, 4),
        (fingerprints[0], 0, 4),
        (fingerprints[1], 1, 2),
    ]
    assert executed_plan(groups).count("FlatMapGroupsInArrow") == 4


def test_fingerprint_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_fingerprint", lambda text: lit(bytes(48)))
    with pytest.raises(RuntimeError, match="cannot be told apart"):
        find_exact_duplicates(documents(spark, ["one", "other"]))


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplicates_by_text_and_preserves_all_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "a\nb"),
        (3, "own"),
        (None, "a b"),
        (5, None),
        (4, ""),
        (6, "c"),
        (6, "c"),
    ]
    ids, texts = zip(*rows, strict=True)
    docs = with_clashing_columns(
        documents(spark, texts, ids), "keep_id", "kept", "handle", "fingerprint", "doc"
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[:3] for row in collect_sorted(deduplicated)] == [
        (*rows[n], "mine") for n in (4, 0, 3, 6, 7)
    ]


def test_rows_with_null_id_are_not_grouped(spark):
    actual = find_exact_duplicates(documents(spark, ["a"] * 3, [None, 1, 1])).drop(
        "text_sha256"
    )
    assert collect_sorted(actual) == [
        (None, None, 1, True),
        (1, 1, 2, True),
        (1, 1, 2, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_non_integer_ids_fail_fast(spark):
    with pytest.raises(ValueError, match="must hold integers, not string"):
        find_exact_duplicates(spark.sql("SELECT 'doc-1' AS doc_id, 'a' AS text"))
