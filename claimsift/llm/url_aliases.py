"""URL parsing and extraction of links that identify two URLs as aliases of the same page.

Each link extraction function returns a DataFrame of ``source`` and ``target`` URLs.
"""

from __future__ import annotations

import html
import re
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

from claimsift.functions.columns import with_optimizer_barrier
from claimsift.llm.chunks import python_values
from claimsift.llm.columns import sanitize_text

# Capture groups: everything through the first "://", the host, the path, and the query including its "?".
_URL_PATTERN = r"(?s)\A(.*?://)([^/?#]*)([^?#]*)([^#]*)"
# Link and meta tags, skipping comments and scripts.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)\A\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""
# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_\w+|ref|fbclid|gclid)="


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and a ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(_extract_url_part(url, 2))


def url_path(url: Column) -> Column:
    """Extract the path between the host and a ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 3)


def normalize_url(url: Column) -> Column:
    """Strip the fragment and lowercase the scheme and host. Returns null if the URL has no ``://``."""
    normalized = concat(
        _ascii_lower(_extract_url_part(url, 1)),
        url_host(url),
        url_path(url),
        _extract_url_part(url, 4),
    )
    return when(url.contains("://"), normalized)


def extract_declared_links(
    pages: DataFrame, url: str = "url", markup: str = "html"
) -> DataFrame:
    """Extract canonical links and ``meta`` refresh redirects from the pages' HTML, resolving relative targets.

    Tags inside comments or scripts are skipped, as are empty or unparseable targets.
    """
    tags = regexp_extract_all(sanitize_text(markup), lit(_TAG_PATTERN), 1)
    references = F.filter(
        transform(tags, _extract_link_target), lambda reference: trim(reference) != ""
    )
    raw_links = pages.select(
        sanitize_text(url).alias("source"), explode(references).alias("reference")
    )
    resolve_udf = arrow_udf(_resolve, "string")
    return raw_links.select(
        "source",
        with_optimizer_barrier(resolve_udf("source", "reference")).alias("target"),
    ).dropna()


def infer_redirects(pages: DataFrame, url: str = "url") -> DataFrame:
    """Infer common redirects for crawls that did not record them.

    Targets use HTTPS and strip ``www.``, ``m.``, a trailing dot and a default port from the host, a trailing
    ``index.html`` or slash from the path, and tracking parameters from the query.
    """
    source = sanitize_text(url)
    path = regexp_replace(url_path(source), r"(?:/index\.html?|/)\z", "")
    query_params = F.filter(
        split(substr(_extract_url_part(source, 4), lit(2)), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    target = concat(
        lit("https://"),
        regexp_replace(
            url_host(source), r"\A(?:www|m)\.(?=[^.]+\.[^:])|\.?:(?:80|443)?\z|\.\z", ""
        ),
        when(path == "", "/").otherwise(path),
        regexp_replace(array_join(query_params, "&"), r"(?s)\A(?=.)", "?"),
    )
    return pages.where(source.contains("://")).select(
        source.alias("source"), target.alias("target")
    )


def _extract_link_target(tag: Column) -> Column:
    is_canonical = tag.rlike(r"(?i)\Alink") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(?<!\S)canonical(?!\S)"
    )
    is_refresh = tag.rlike(r"(?i)\Ameta") & _extract_attribute(tag, "http-equiv").rlike(
        r"(?i)\A\s*refresh\s*\z"
    )
    refresh_target = regexp_extract(
        _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
    )
    return when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh_target
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    return regexp_extract(
        tag, rf"""(?is)\s{name}\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|\S*)""", 1
    )


def _resolve(bases: pa.Array, references: pa.Array) -> pa.Array:
    def to_absolute_url(base: str, reference: str) -> str | None:
        try:
            # Decode only semicolon-terminated entities, so "&copy=1" in a query does not become a copyright sign.
            return urljoin(
                base,
                re.sub(
                    r"&#?\w+;", lambda entity: html.unescape(entity[0]), reference
                ).strip(),
            )
        except ValueError:
            return None

    return pa.array(
        map(to_absolute_url, python_values(bases), python_values(references)),
        pa.string(),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group_index), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
