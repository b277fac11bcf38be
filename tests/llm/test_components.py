import random

import pytest

from claimsift.llm.components import connected_components
from tests.llm.corpora import reference_connected_components


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_matches_reference_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(100, 300))]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    rng.shuffle(edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    ).collect()
    expected = reference_connected_components(range(600), edges)
    assert sorted(actual) == [
        (node, component) for node, component in expected.items() if node != component
    ]


def test_ignores_self_loops_duplicate_edges_and_null_endpoints(spark):
    edges = [("b", "a"), ("a", "b"), ("c", "c"), ("d", None), (None, None), ("é", "b")]
    actual = connected_components(
        spark.createDataFrame(edges, "node string, component string")
    )
    assert sorted(actual.collect()) == [("b", "a"), ("é", "a")]


def test_empty_input_returns_no_rows(spark):
    assert (
        connected_components(spark.createDataFrame([], "a long, b long")).collect()
        == []
    )
