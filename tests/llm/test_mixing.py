import math
import struct
from collections import Counter
from functools import reduce
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_distinct, expr, lit
from xxhash import xxh64_intdigest

from claimsift.llm import mixing
from claimsift.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    compute_repetition_rates,
    tempered_weights,
)
from claimsift.llm.queries import source_mixture
from claimsift.runtime.session import session_settings
from tests.helpers import executed_plan, collect_sorted, sql_rows
from tests.llm.corpora import with_clashing_columns

FIELDS = "doc_id long, source string, text string"
WEIGHTS = fixed_weights({"hot": 2, "rare": 5, None: 3})


@pytest.fixture(scope="module")
def skewed(spark):
    source = expr(
        "CASE WHEN id < 6000 THEN 'hot' WHEN id < 7000 THEN 'rare' WHEN id < 8000 THEN 'unwanted' END"
    )
    return spark.range(10_000).select(
        col("id").alias("doc_id"), source.alias("source"), lit("ab").alias("text")
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(mean, probability):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(10**6)
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = list(
        product([1e-4, 0.3, 1.0, 7.5, 80.0, 900.0, 30_000.0], [1e-6, 0.2, 0.5, 0.999])
    )
    df = spark.createDataFrame(
        [*cases, (0.0, 0.999), (2.0, 0.0)], "mean double, share double"
    )
    counts = [
        row[0]
        for row in df.select(poisson_quantile(col("mean"), col("share"))).collect()
    ]
    assert counts == [*(reference_quantile(*case) for case in cases), 0, 0]


def test_computes_repetition_rates_from_weights_sizes_and_budget(spark):
    docs = spark.createDataFrame(
        [(1, "a", "x" * 9), (2, "a", None), (3, None, "é"), (4, "blank", "")], FIELDS
    )
    assert collect_sorted(
        compute_repetition_rates(docs, tempered_weights(0.5), budget=36)
    ) == [
        (None, 1, 0.25, 9),
        ("a", 9, 0.75, 3),
        ("blank", 0, 0, 0),
    ]
    rates_by_doc_count = compute_repetition_rates(
        docs, fixed_weights({}, others=1), size=lit(3)
    )
    assert [row[3] for row in collect_sorted(rates_by_doc_count)] == pytest.approx(
        [4 / 3, 2 / 3, 4 / 3]
    )


def test_sources_match_target_proportions_with_poisson_copy_counts(skewed):
    rows = mix_sources(skewed, WEIGHTS).collect()
    sizes = Counter(row.source for row in rows)
    for source, expected in {
        "hot": 2_000,
        "rare": 5_000,
        None: 3_000,
        "unwanted": 0,
    }.items():
        assert abs(sizes[source] - expected) <= 4 * math.sqrt(expected)
    copies = Counter(row.doc_id for row in rows)
    assert np.var([copies[doc_id] for doc_id in range(6_000, 7_000)]) == pytest.approx(
        5, rel=0.2
    )
    assert {(row.doc_id, row.copy_no) for row in rows} == {
        (key, n) for key in copies for n in range(copies[key])
    }


def test_output_is_globally_shuffled_and_deterministic_per_seed(
    spark, skewed, monkeypatch
):
    rows = mix_sources(skewed, WEIGHTS).collect()
    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.05
    assert mix_sources(skewed, WEIGHTS, seed=1).collect() != rows
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", 1)
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert mix_sources(skewed.repartition(5), WEIGHTS).collect() == rows


def test_single_document_can_be_heavily_oversampled(spark):
    mixed = mix_sources(
        spark.createDataFrame([(1, "a", "x")], FIELDS),
        tempered_weights(),
        budget=50_000,
    )
    n_rows, n_distinct_copies = mixed.agg(count("*"), count_distinct("copy_no")).first()
    assert n_rows == n_distinct_copies == pytest.approx(50_000, abs=1_000)


def test_preserves_edge_case_rows_and_clashing_columns(spark):
    rows = [(None, None, None), (1, None, "y" * 200_000), (2, None, ""), (2, None, "")]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, FIELDS), "COPY_NO", "n_copies", "doc", "source_key"
    )
    mixed = mix_sources(
        docs, tempered_weights(), budget=80, size=lit(1), annotate=False
    )
    counts = Counter(row[:3] for row in mixed.collect())
    assert mixed.columns == docs.columns
    assert counts.keys() == set(rows) and counts[rows[2]] % 2 == 0
    assert mix_sources(docs, tempered_weights()).select("copy_no").dtypes == [
        ("copy_no", "bigint")
    ]


def test_empty_input_or_unmatched_weights_return_no_rows(skewed):
    assert mix_sources(skewed.limit(0), WEIGHTS).count() == 0
    assert mix_sources(skewed, fixed_weights({"absent": 1})).count() == 0
    with pytest.raises(ValueError, match="not negative"):
        fixed_weights({"hot": -1})


def test_source_mixture(spark, sample_tables):
    mixed = source_mixture(spark, sample_tables)
    corpus = sql_rows(sample_tables, "SELECT * FROM documents")
    assert {row[:5] for row in mixed.collect()} < set(corpus)
    assert mixed.count() == pytest.approx(len(corpus), rel=0.15)
    plan = executed_plan(mixed)
    assert "Python" not in plan and plan.count("- Exchange") == 1


def test_mixture_matches_single_machine_reference(spark):
    def hash_row(salt, doc_id, source, *copy_no):
        source_key = b"" if source is None else sha256(source.encode()).digest()[:16]
        parts = [f"42:{salt}".encode(), struct.pack("<q", doc_id), source_key]
        parts += [struct.pack("<q", number) for number in copy_no]
        return reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42)

    rows = [
        (n - 50, ["hot", "hot", "hot", "rare", None][n % 5], "x" * (n % 7))
        for n in range(400)
    ]
    sizes = Counter(source for _, source, text in rows for _ in text)
    expected = []
    for doc_id, source, text in rows:
        rate = (
            {"hot": 0.2, "rare": 0.5, None: 0.3}[source] * sizes.total() / sizes[source]
        )
        cdf = accumulate(
            math.exp(-rate) * rate**k / math.factorial(k) for k in range(60)
        )
        n_copies = sum(
            probability <= (hash_row("replicate", doc_id, source) >> 11) / 2**53
            for probability in cdf
        )
        keys = [
            (hash_row("mixture order", doc_id, source, n) + 2**63) % 2**64 - 2**63
            for n in range(n_copies)
        ]
        expected += [
            (doc_id, source, text, copy_no, key) for copy_no, key in enumerate(keys)
        ]
    mixture = mix_sources(spark.createDataFrame(rows, FIELDS), WEIGHTS).drop(
        "repetition_rate"
    )
    assert mixture.collect() == sorted(expected, key=lambda row: row[-1])
