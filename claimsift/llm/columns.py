"""Column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    replace,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
)

from claimsift.functions.columns import with_optimizer_barrier, quoted

# Word separators, for use inside a regex character class: space, tab, LF, VT, FF and CR.
WHITE_SPACE = r"\x20\x09-\x0D"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column) -> Column:
    """Split text into words on whitespace. Splitting on a literal space is several times faster than a regex."""
    for separator in "\t\n\v\f\r":
        text = replace(text, lit(separator), lit(" "))
    return array_remove(split(text, " "), "")


def hash_join_key(value: Column) -> Column:
    """Hash a string of any length to a 16-byte join key. Null maps to its own distinct key."""
    return coalesce(unhex(substring(sha2(value, 256), 1, 32)), lit(b""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_working{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive struct expression as a column, evaluating the struct once per row."""
    name = temp_column_name(df)
    struct_df = df.withColumn(name, with_optimizer_barrier(struct))
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)
