"""Tests for periodic run detection. The repetitive texts are synthetic."""

import random
from itertools import pairwise, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm.periodic_runs import (
    RunRule,
    collapse_periodic_runs,
    find_periodic_runs,
)
from claimsift.llm.queries import periodic_run_report
from claimsift.llm.suffix_arrays import (
    iter_child_intervals,
    build_enhanced_suffix_array,
)
from claimsift.sources.tables import read_table
from tests.helpers import executed_plan, collect_sorted, sql_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns, words


def fibonacci_text(n_steps):
    previous, current = ["a"], ["a", "b"]
    for _ in range(n_steps):
        previous, current = current, current + previous
    return " ".join(current)


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 2))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


@settings(deadline=None, derandomize=True, max_examples=200)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_enhanced_suffix_array_matches_naive_suffix_sort(symbols):
    text = [0, *symbols, 4]
    suffixes = sorted(text[start:] for start in range(len(text)))
    suffix_array, ranks, lcp = build_enhanced_suffix_array(np.array(text))
    assert [text[start:] for start in suffix_array] == suffixes
    assert list(suffix_array[ranks]) == list(range(len(text)))
    assert list(lcp) == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
        0,
    ]

    def find_interval(prefix):
        matching_ranks = [
            rank
            for rank, suffix in enumerate(suffixes)
            if suffix[: len(prefix)] == prefix
        ]
        return matching_ranks[0], matching_ranks[-1] + 1

    edges = {
        (find_interval(suffix[: n + 1]), find_interval(suffix[:n]), n)
        for suffix in suffixes
        for n in range(1, len(suffix))
    }
    expected = sorted(
        (*child, *parent, depth) for child, parent, depth in edges if child != parent
    )
    assert (
        sorted(
            child
            for batch in iter_child_intervals(lcp)
            for child in zip(*batch, strict=True)
        )
        == expected
    )


@pytest.mark.parametrize("rule", [RunRule(), RunRule(0, 2), RunRule(9, 3)])
def test_find_periodic_runs_matches_brute_force(spark, rule):
    rng = random.Random(11)
    texts = [" ".join(letters) for letters in product("ab", repeat=11)]
    texts += [" ".join(generate_nested_repeats(rng, 3)) for _ in range(300)] + [
        fibonacci_text(14),
        *EDGE_CASE_TEXTS,
    ]
    expected = []
    for doc_id, doc_words in enumerate(map(words, texts)):
        runs = plain.periodic_runs(doc_words, rule.min_words, rule.min_repeats)
        collapsed_words = plain.collapsed(doc_words, runs)
        expected.append(
            (
                doc_id,
                len(doc_words),
                runs,
                len(doc_words) - len(collapsed_words),
                " ".join(collapsed_words),
            )
        )
    assert (
        collect_sorted(find_periodic_runs(documents(spark, texts), rule).drop("text"))
        == expected
    )


def test_report_matches_reference_without_shuffle(spark, sample_tables):
    rows = sql_rows(sample_tables, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    report_df = periodic_run_report(read_table(spark, sample_tables, "documents"))
    assert collect_sorted(report_df) == [
        (doc_id, *plain.run_report(words(text))) for doc_id, text in rows
    ]
    assert (
        "Exchange" not in executed_plan(report_df)
        and executed_plan(report_df).count("ArrowEvalPython") == 1
    )


def test_report_picks_first_run_on_tie_and_respects_document_boundaries(spark):
    texts = ["x " + "a b " * 4 + "c " * 8, "c c c", "c c c", "c C c c c c c"]
    report_df = periodic_run_report(
        documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    no_runs = (0, None, None, None, None)
    assert [row[1:6] for row in collect_sorted(report_df)] == [
        (2, 1, 8, 2, 4_000),
        no_runs,
        no_runs,
        no_runs,
    ]


def test_handles_very_long_runs_and_periods(spark):
    repeated_text = " ".join(f"w{n}" for n in range(50_000))
    runs_df = find_periodic_runs(
        documents(spark, ["la " * 300_000, f"intro {f'{repeated_text} ' * 4}w0 w1 end"])
    )
    assert collect_sorted(runs_df.select("doc_id", "runs", "collapsed")) == [
        (0, [(0, 300_000, 1)], "la"),
        (1, [(1, 200_002, 50_000)], f"intro {repeated_text} end"),
    ]


def test_collapse_preserves_rows_columns_and_texts_without_runs(spark):
    texts = ["buy\tnow " * 5 + "please", None, " two\n lines ", " two\n lines "]
    docs_df = with_clashing_columns(
        documents(spark, texts, [None, 1, 2, 2]), "runs", "collapsed", "n_words"
    )
    collapsed_df = collapse_periodic_runs(docs_df)
    assert collapsed_df.columns == docs_df.columns
    assert collect_sorted(collapsed_df) == [
        (None, "buy now please", *collect_sorted(docs_df)[0][2:]),
        *collect_sorted(docs_df)[1:],
    ]
    runs_df = find_periodic_runs(docs_df)
    assert sorted(runs_df.columns) == sorted([*docs_df.columns, "n_dropped"])
    assert collect_sorted(runs_df.select("n_words", "`a.b`")) == [
        (n, "mine") for n in (0, 2, 2, 11)
    ]


@pytest.mark.parametrize("texts", [[], [None], ["", " "]])
def test_empty_null_and_blank_inputs_have_no_runs(spark, texts):
    runs_df = find_periodic_runs(documents(spark, texts))
    assert collect_sorted(runs_df.drop("doc_id", "text")) == [(0, [], 0, "")] * len(
        texts
    )


def test_run_rule_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        RunRule(min_repeats=1)
