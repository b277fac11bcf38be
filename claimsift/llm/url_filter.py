"""Rule-based filtering of URLs and their aliases.

Redirects and canonical links group URLs into connected components. A direct rule match always takes precedence, so an
explicit allow is never overridden. An unmatched URL is blocked if a rule blocks any URL in its component. Allow rules
do not propagate; otherwise any page could bypass a block by declaring an allowed URL as canonical.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    size,
    split,
    struct,
    substring_index,
    when,
)

from claimsift.functions.columns import with_optimizer_barrier
from claimsift.llm.columns import let, hash_join_key, sanitize_text
from claimsift.llm.components import connected_components
from claimsift.llm.url_aliases import url_host, normalize_url, url_path
from claimsift.operators.joins import BROADCAST_ROWS, attach_results, exclude_rows
from claimsift.runtime.workspace import Store, interim_tables, stored

ALLOW = "allow"
BLOCK = "block"

_BROADCAST_BYTES = 2**26
_ADDED = ("host", "path", "rule", "verdict", "blocked_by")


def build_url_rules(
    spark: SparkSession, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """Build a ``rule``/``verdict`` DataFrame from short lists. A rule is a host and path prefix, e.g. ``net/en/``."""
    rows = [
        (rule, verdict)
        for verdict, rules in ((BLOCK, block), (ALLOW, allow))
        for rule in rules
    ]
    entries = array(*(struct(lit(rule), lit(verdict)) for rule, verdict in rows))
    return spark.tvf.inline(
        entries.cast("array<struct<rule: string, verdict: string>>")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``verdict`` and ``blocked_by`` (the rule that blocks an alias).

    ``rules`` can be any size and follows the schema of ``build_url_rules``. A rule matches URLs on its host or any
    subdomain that start with its path prefix. The longest rule wins, and ties go to allow. Rules with nulls or an
    unknown verdict are ignored. ``links`` has ``source`` and ``target`` URLs, which need not appear in ``pages``; see
    ``url_aliases``. A URL that is null or lacks ``://`` has an empty host and path and is allowed. Duplicate rows get
    the same result. All columns of ``pages`` are shuffled once, so use ``drop_blocked_pages`` if it contains the HTML.
    Empty input gives empty output, and all URLs are allowed if there are no rules. The five added columns overwrite
    existing columns with the same names.
    """
    rows = pages.select(
        struct("*").alias("page"), sanitize_text(url).alias("url")
    ).withColumn("node", _url_node_key(col("url")))
    annotated = attach_results(
        rows, _compute_url_decisions(pages, rules, links, url), "node"
    ).withColumns(
        {
            "page": col("page").dropFields(*_ADDED),
            "host": url_host(col("url")),
            "path": url_path(col("url")),
            "verdict": coalesce("verdict", lit(ALLOW)),
        }
    )
    return annotated.select("page.*", *_ADDED)


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url"
) -> DataFrame:
    """Return the rows that ``apply_url_rules`` allows, unchanged."""
    blocked = _compute_url_decisions(pages, rules, links, url).where(
        col("verdict") == BLOCK
    )
    rows = pages.select(
        struct("*").alias("page"), _url_node_key(sanitize_text(url)).alias("node")
    )
    return exclude_rows(rows, blocked, "node").select("page.*")


def _compute_url_decisions(
    pages: DataFrame, rules: DataFrame, links: DataFrame, url: str
) -> DataFrame:
    """Return ``node``, ``rule``, ``verdict`` and ``blocked_by`` for URLs that match a rule or inherit a block."""
    with interim_tables(pages.sparkSession) as store:
        links = store(
            links.select(
                sanitize_text("source").alias("source"),
                sanitize_text("target").alias("target"),
            )
        )
        urls = pages.select(sanitize_text(url).alias("url")).union(
            links.select(explode(array("source", "target")))
        )
        direct_matches = store(
            _match_best_rules(urls.where(col("url").contains("://")), rules, store)
        )
        components = connected_components(
            store(
                links.select(
                    *(_url_node_key(col(name)).alias(name) for name in links.columns)
                )
            )
        )

        roots = components.select(
            col("component").alias("node"), "component"
        ).distinct()
        members = store(components.union(roots).join(direct_matches, "node", "left"))
        blocked_components = (
            members.where(col("verdict") == BLOCK)
            .groupBy("component")
            .agg(F.min("rule").alias("blocked_by"))
        )
        aliases = attach_results(
            members.where(isnull("rule")), blocked_components, "component", "inner"
        )
        inherited_blocks = aliases.drop("component").withColumn("verdict", lit(BLOCK))
        return stored(
            direct_matches.unionByName(inherited_blocks, allowMissingColumns=True)
        )


def _match_best_rules(urls: DataFrame, rules: DataFrame, store: Store) -> DataFrame:
    """Return ``node`` with the highest-priority ``rule`` and its ``verdict`` for each URL that matches a rule.

    Each URL is expanded into candidate join keys (domain suffix, path prefix), which are equi-joined to the rules.
    Only prefix lengths that occur in the host's rules are generated. This avoids collecting or iterating over a
    host's rules, regardless of how many it has.
    """
    rule_url = concat(lit("://"), "rule")
    parsed_rules = store(
        rules.where(isnotnull("rule") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(url_host(rule_url).alias("host"), url_path(rule_url).alias("start"))
        .agg(F.max(col("verdict") == ALLOW).alias("allows"))
    )
    n_rules, n_bytes, max_labels = parsed_rules.agg(
        count("*"),
        F.sum(octet_length("host") + octet_length("start")),
        F.max(size(split("host", r"\."))),
    ).first()

    def join_lookup(
        df: DataFrame, lookup: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        can_broadcast = n_rules <= BROADCAST_ROWS and (n_bytes or 0) <= _BROADCAST_BYTES
        return (
            df.join(broadcast(lookup), join_keys)
            if can_broadcast
            else attach_results(df, lookup, join_keys, "inner")
        )

    url = col("url")
    prefix_lengths = parsed_rules.groupBy("host").agg(
        collect_set(length("start")).alias("lengths")
    )
    hosts = urls.select(
        url, explode(_domain_suffixes(url_host(url), max_labels or 1)).alias("host")
    )
    prefixes = (
        join_lookup(hosts, prefix_lengths, ["host"])
        .withColumn("length", explode("lengths"))
        .withColumn("start", with_optimizer_barrier(left(url_path(url), col("length"))))
    )
    rule = concat("host", "start")
    priority = struct(length(rule).alias("length"), "allows", rule.alias("rule"))
    best_matches = (
        join_lookup(prefixes, parsed_rules, ["host", "start"])
        .groupBy(_url_node_key(url).alias("node"))
        .agg(F.max(priority).alias("best"))
    )
    return best_matches.select(
        "node",
        "best.rule",
        when(col("best.allows"), ALLOW).otherwise(BLOCK).alias("verdict"),
    )


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, limited to those with at most ``max_labels`` labels."""

    def build_suffixes(hostname: Column) -> Column:
        return array_distinct(
            array(
                *(substring_index(hostname, ".", -n) for n in range(1, max_labels + 1))
            )
        )

    return let(host, build_suffixes)


def _url_node_key(url: Column) -> Column:
    """Return the URL's node key in the link graph, or null if the value is not a URL."""
    return when(url.contains("://"), hash_join_key(normalize_url(url)))
