"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def utc_date(timestamp_column: str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp_column) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp_column: str) -> Column:
    return timestamp_seconds(
        floor(unix_seconds(timestamp_column) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def format_utc_timestamp(timestamp_column: str) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    second_of_day = pmod(unix_seconds(timestamp_column), lit(_SECONDS_PER_DAY))
    time_text = format_string(
        " %02d:%02d:%02d",
        floor(second_of_day / _SECONDS_PER_HOUR),
        floor(second_of_day % _SECONDS_PER_HOUR / 60),
        second_of_day % 60,
    )
    return concat(utc_date(timestamp_column).cast("string"), time_text)
