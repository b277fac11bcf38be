"""Classification flags and the weak ("silver") label derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnan,
    lit,
    nanvl,
    when,
)

from claimsift.functions.columns import quoted
from claimsift.schemas import FLAG_PREFIX


def get_flag_columns(df: DataFrame, prefix: str = FLAG_PREFIX) -> list[str]:
    """Return the sorted column names that start with ``prefix`` (case-sensitive). Raise ValueError if none match."""
    flags = sorted(name for name in df.columns if name.startswith(prefix))
    if not flags:
        if near_match := next(
            (name for name in df.columns if name.lower().startswith(prefix.lower())),
            None,
        ):
            raise ValueError(
                f"no flag column starts with {prefix!r}; try --flag-prefix {near_match[: len(prefix)]}"
            )
        raise ValueError(
            f"no flag column starts with {prefix!r}; the columns are {', '.join(df.columns)}"
        )
    return flags


def flag_is_missing(flag: str) -> Column:
    value = col(quoted(flag)).cast("double")
    return value.isNull() | isnan(value)


def flag_value(flag: str) -> Column:
    """Cast a numeric or boolean flag to double, replacing null and NaN with 0."""
    return expr(f"coalesce(nanvl(double({quoted(flag)}), 0D), 0D)")


def flag_is_set(flag: str) -> Column:
    return flag_value(flag) > 0


def label_from_values(values: Sequence[Column]) -> Column:
    """Return 1 if the sum of the flag values is positive, else 0. A retracted flag (-1) therefore cancels a set one."""
    total = sum(values, start=lit(0.0))
    return (nanvl(total, lit(0.0)) > 0).cast("int")


def active_flag_names(flags: Sequence[str]) -> Column:
    """Return an array of the names of the ``flags`` that are set on the row, in the given order."""
    return array_compact(array(*(when(flag_is_set(flag), lit(flag)) for flag in flags)))
