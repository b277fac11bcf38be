"""Parsing of CSV files whose entire contents are stored in a string column.

Spark's ``from_csv`` reads one record per string and cannot distinguish a closed quoted cell from one truncated at the
end of the file, so records and cells are extracted with regular expressions. All repetition in the patterns is
possessive, which keeps matching linear in the input length and avoids stack overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CONTENT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSED_CELL_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_CONTENT_PATTERN}'
)
_ANY_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_CONTENT_PATTERN}'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_ANY_CELL_PATTERN}(?:,{_ANY_CELL_PATTERN})*+"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def split_csv_records(file_text: Column) -> Column:
    """Split a file into records, header included, dropping the byte order mark, record terminators and empty lines."""
    body = when(
        file_text.startswith("\N{BYTE ORDER MARK}"), substr(file_text, lit(2))
    ).otherwise(file_text)
    return regexp_extract_all(body, lit(_RECORD_PATTERN), 0)


def quotes_are_closed(record: Column) -> Column:
    return record.rlike(rf"\A{_CLOSED_CELL_PATTERN}(?:,{_CLOSED_CELL_PATTERN})*+\z")


def parse_csv_cells(record: Column) -> Column:
    """Split a record into unquoted cells. Empty cells, quoted or not, become null."""
    cells = regexp_extract_all(
        concat(lit(","), record), lit(f",({_ANY_CELL_PATTERN})"), 1
    )
    return transform(cells, _unquote)


def _unquote(cell: Column) -> Column:
    quoted_content = regexp_extract(cell, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1)
    suffix = regexp_replace(cell, rf'\A"{_QUOTED_CONTENT_PATTERN}"?+', "")
    return (
        when(cell.isin("", '""'), None)
        .when(
            cell.startswith('"'),
            concat(replace(quoted_content, lit('""'), lit('"')), suffix),
        )
        .otherwise(cell)
    )


def whole_number(cell: Column) -> Column:
    """Parse a digits-only cell as a bigint, else null. ``2.0000E+10`` yields null because it has lost precision."""
    return when(cell.rlike(r"\A[0-9]++\z"), cell.try_cast("bigint"))


def signed_number(cell: Column, data_type: str) -> Column:
    """Parse an integer with an optional minus sign, else null. Accepts the ``.0`` suffix that spreadsheets may add."""
    return regexp_extract(cell, r"\A(-?+[0-9]++)(?:\.0++)?+\z", 1).try_cast(data_type)


def decimal_number(cell: Column) -> Column:
    """Parse a number with an optional decimal point and exponent as a double, else null."""
    return when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast("double"))
