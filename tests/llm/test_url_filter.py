"""Tests for URL filtering. All URLs and pages are synthetic."""

import random

import pytest

from claimsift.llm import url_filter
from claimsift.llm.queries import BLOCKED_URLS, url_verdicts
from claimsift.llm.queries_sql import MATCHING_URL_RULES_SQL
from claimsift.llm.url_aliases import infer_redirects, extract_declared_links
from claimsift.llm.url_filter import (
    drop_blocked_pages,
    apply_url_rules,
    build_url_rules,
)
from tests.helpers import assert_matches_sql, collect_sorted
from tests.llm.corpora import reference_connected_components, with_clashing_columns


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_links_df(spark, pairs=()):
    return spark.createDataFrame(list(pairs), "source string, target string")


def test_url_verdicts(spark, sample_tables):
    verdicts_df = url_verdicts(spark, sample_tables)
    assert_matches_sql(
        verdicts_df.drop("verdict", "blocked_by"), sample_tables, MATCHING_URL_RULES_SQL
    )
    assert all(
        (row.verdict == "block") == (row.rule in BLOCKED_URLS)
        for row in verdicts_df.collect()
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(url_filter, "BROADCAST_ROWS", broadcast_rows)
    rules = build_url_rules(
        spark,
        ["test/", "Both.example", "b.test/x/y", None],
        ["ok.test/en/", "both.example"],
    )
    long_path = "/" + "p" * 100_000
    expected_by_url = {
        "http://A.Test/x?q=/en/": ("a.test", "/x", "test/", "block"),
        "https://www.ok.test/en/1#top": (
            "www.ok.test",
            "/en/1",
            "ok.test/en/",
            "allow",
        ),
        "https://ok.test/EN/": ("ok.test", "/EN/", "test/", "block"),
        "https://notok.test/en/": ("notok.test", "/en/", "test/", "block"),
        "http://b.test/x/yz": ("b.test", "/x/yz", "b.test/x/y", "block"),
        "http://a.test?next=http://b.test/": ("a.test", "", None, "allow"),
        "http://contest/": ("contest", "/", None, "allow"),
        "http://both.example": ("both.example", "", "both.example", "allow"),
        f"x://É.test{long_path}": ("É.test", long_path, "test/", "block"),
        "a.test/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_clashing_columns(
        make_pages_df(spark, [*expected_by_url, *expected_by_url]),
        "Host",
        "verdict",
        "node",
        "page",
    )
    verdicts_df = apply_url_rules(pages_df, rules, make_links_df(spark)).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in collect_sorted(verdicts_df)] == [
        *expected_by_url.values()
    ] * 2


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    chain = [
        "http://short.example/1",
        "http://uncrawled.example/",
        "http://bad.example/x",
        "http://good.example/",
    ]
    links_df = make_links_df(
        spark,
        [
            *zip(chain, chain[1:]),
            ("http://mirror.example/", chain[3]),
            (None, chain[2]),
            ("", ""),
        ],
    )
    urls = [
        "http://SHORT.example/1#top",
        chain[3],
        "http://mirror.example/",
        "http://other.example/",
        None,
    ]
    pages_df = make_pages_df(spark, urls)
    rules = build_url_rules(spark, ["bad.example/"], ["good.example/"])
    assert collect_sorted(
        apply_url_rules(pages_df, rules, links_df).select(
            "page_id", "rule", "verdict", "blocked_by"
        )
    ) == [
        (0, None, "block", "bad.example/"),
        (1, "good.example/", "allow", None),
        (2, None, "block", "bad.example/"),
        (3, None, "allow", None),
        (4, None, "allow", None),
    ]
    assert collect_sorted(drop_blocked_pages(pages_df, rules, links_df)) == [
        (n, urls[n]) for n in (1, 3, 4)
    ]


def test_block_propagation_matches_brute_force_on_random_graph_with_hub(spark):
    rng = random.Random(8)
    hosts = rng.choices(["bad", "good", "plain"], [1, 3, 20], k=600)
    urls = [f"http://{host}.example/{n}" for n, host in enumerate(hosts)]
    edges = [(n, 0) for n in range(200)] + [
        (rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(200)
    ]
    components = reference_connected_components(range(600), edges)
    blocked_components = {
        components[n] for n, host in enumerate(hosts) if host == "bad"
    }
    links_df = make_links_df(spark, [(urls[src], urls[dst]) for src, dst in edges])
    verdicts_df = apply_url_rules(
        make_pages_df(spark, urls),
        build_url_rules(spark, ["bad.example"], ["good.example"]),
        links_df,
    )
    blocked_ids = [
        n
        for n, host in enumerate(hosts)
        if host != "good" and components[n] in blocked_components
    ]
    assert [
        row[0] for row in collect_sorted(verdicts_df.where("verdict = 'block'"))
    ] == blocked_ids


def test_empty_pages_or_rules_block_nothing(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []),
            build_url_rules(spark, ["test/"]),
            make_links_df(spark),
        ).collect()
        == []
    )
    assert (
        apply_url_rules(
            make_pages_df(spark, ["http://a.test/"]),
            build_url_rules(spark),
            make_links_df(spark),
        )
        .first()
        .verdict
        == "allow"
    )


def test_extracts_canonical_links_and_meta_refresh_targets(spark):
    expected_targets = {
        '<link rel="canonical" href="https://b.example/?a=1&amp;b=2&copy=3">': "https://b.example/?a=1&b=2&copy=3",
        "<LINK HREF='../up' REL='alternate canonical'/>": "http://a.example/up",
        "<link rel=canonical href=//c.example/x>": "http://c.example/x",
        """<meta content="0; URL='/moved'" http-equiv="Refresh">""": "http://a.example/moved",
        f"<p>{'<link ' * 50_000}<link rel=canonical href=late>": "http://a.example/dir/late",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="canonical.css">': None,
        '<link rel="canonical" href="">': None,
        '<link rel="canonical" href="http://[broken">': None,
        '<!-- <link rel="canonical" href="/old"> --><script>"<link rel=canonical href=/js>"</script>': None,
        None: None,
    }
    pages_df = spark.createDataFrame(
        [("http://a.example/dir/page", html) for html in expected_targets],
        "url string, html string",
    )
    assert sorted(
        row.target for row in extract_declared_links(pages_df).collect()
    ) == sorted(filter(None, expected_targets.values()))


def test_inferred_redirects_point_to_normalized_url(spark):
    expected_targets = {
        "http://WWW.a.example/dir/index.html?utm_source=x&page=2&ref=y#top": "https://a.example/dir?page=2",
        "https://m.a.example": "https://a.example/",
        "https://m.example/x/?utm_medium=z": "https://m.example/x",
    }
    assert (
        dict(
            infer_redirects(
                make_pages_df(spark, [*expected_targets, None, "no url"])
            ).collect()
        )
        == expected_targets
    )


def test_url_verdicts_propagates_blocks_via_declared_links_and_host_variants(
    spark, tmp_path
):
    rows = [
        (
            0,
            "https://mirror.example/x",
            '<link rel="canonical" href="https://example.net/x">',
        ),
        (1, "https://example.net:443/y", None),
        (2, "https://example.net./z", None),
        (3, "https://mirror.example/y", ""),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts_df = url_verdicts(spark, str(tmp_path)).select(
        "page_id", "rule", "verdict", "blocked_by"
    )
    assert collect_sorted(verdicts_df) == [
        *((n, None, "block", "net/") for n in range(3)),
        (3, None, "allow", None),
    ]
