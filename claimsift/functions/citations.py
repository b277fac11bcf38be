"""Extraction of quoted phrases from a rationale, and text normalization for matching them against a claim."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
)


def normalize_text(text: Column) -> Column:
    """Lowercase ASCII letters only, and collapse each run of spaces, tabs and line breaks into a single space."""
    return translate(
        regexp_replace(text, r"[ \t\r\n]+", " "), ascii_uppercase, ascii_lowercase
    )


def extract_quoted_phrases(text: Column) -> Column:
    """Extract the non-empty substrings between pairs of double quotes. An unmatched final quote is ignored."""
    return array_remove(regexp_extract_all(text, lit('"([^"]*+)"'), 1), "")
