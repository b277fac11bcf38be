"""Read CSV files with multi-line quoted fields in parallel, even within a single large file.

Spark's multi-line reader uses one task per file, rewrites line endings inside fields if the records end in CRLF, and
treats an unterminated quote as closed. This module instead splits the files into blocks of plain text lines. Whether
a line ends inside a quoted field depends only on the line and on its initial quote state. Both initial states are
therefore propagated through each block, and a summary with one row per block then determines which one applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from claimsift.functions.csv_text import quotes_are_closed
from claimsift.runtime.locations import PathLike
from claimsift.sources.tables import source_file

_BLOCK_KEY = ["file", "block"]


def read_csv_records(spark: SparkSession, paths: Sequence[PathLike]) -> DataFrame:
    """Read ``paths`` recursively and return ``file``, ``record_no`` (0 for the header) and ``raw_record``.

    Drops the byte order mark, empty lines and each record's trailing LF or CRLF. Everything else is preserved.
    """
    text_df = spark.read.text(
        [str(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    )
    lines = text_df.select(
        source_file().alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    file_window = Window.partitionBy("file").orderBy("block")
    ends_inside = [
        ~quotes_are_closed(concat(lit(prefix), "line")) for prefix in ("", '"')
    ]
    lines = _propagate_quote_state(lines, block_window, *ends_inside)

    def ends_record(begins_inside: Column) -> Column:
        return ~_ends_in_quotes(begins_inside) & ~col("line").isin("", "\r")

    def summarize_block(begins_inside: Column) -> Column:
        final_state = max_by(_ends_in_quotes(begins_inside), "line_no").alias(
            "ends_inside"
        )
        return struct(
            final_state, count_if(ends_record(begins_inside)).alias("n_records")
        )

    summaries = lines.groupBy(*_BLOCK_KEY).agg(
        summarize_block(lit(False)).alias("outside"),
        summarize_block(lit(True)).alias("inside"),
    )
    begins_inside = col("begins_inside")
    n_records = when(begins_inside, col("inside.n_records")).otherwise(
        col("outside.n_records")
    )
    blocks = (
        _propagate_quote_state(
            summaries,
            file_window,
            col("outside.ends_inside"),
            col("inside.ends_inside"),
        )
        .withColumn(
            "begins_inside",
            lag(_ends_in_quotes(lit(False)), default=False).over(file_window),
        )
        .select(
            *_BLOCK_KEY,
            "begins_inside",
            (F.sum(n_records).over(file_window) - n_records).alias("n_earlier"),
        )
    )

    is_record_end = ends_record(begins_inside)
    record_no = (
        col("n_earlier")
        + count_if(is_record_end).over(block_window)
        - is_record_end.cast("int")
    )
    numbered_lines = (
        lines.join(blocks, _BLOCK_KEY)
        .where(is_record_end | _ends_in_quotes(begins_inside))
        .withColumn("record_no", record_no)
    )
    record_text = array_join(
        sort_array(collect_list(struct("block", "line_no", "line")))["line"], "\n"
    )
    return numbered_lines.groupBy("file", "record_no").agg(
        regexp_replace(record_text, r"\r\z", "").alias("raw_record")
    )


def _propagate_quote_state(
    df: DataFrame, window: WindowSpec, from_outside: Column, from_inside: Column
) -> DataFrame:
    """Compose per-row quote state transitions over ``window``.

    ``from_outside`` and ``from_inside`` indicate whether a row ends inside quotes for each initial state, so a row
    preserves the state, toggles it or resets it to a constant. Adds ``flipped`` (whether the running toggle count is
    odd) and ``as_if_begun_inside`` (the effective initial state implied by the latest reset).
    """
    flipped = count_if(col("from_outside") & ~col("from_inside")).over(window) % 2 == 1
    implied_state = when(
        col("from_outside") == col("from_inside"), col("from_outside") != col("flipped")
    )
    return (
        df.withColumns({"from_outside": from_outside, "from_inside": from_inside})
        .withColumn("flipped", flipped)
        .withColumn(
            "as_if_begun_inside", last(implied_state, ignorenulls=True).over(window)
        )
    )


def _ends_in_quotes(begins_inside: Column) -> Column:
    """Return whether the current row ends inside a quoted field, given the window's initial quote state."""
    return coalesce("as_if_begun_inside", begins_inside) != col("flipped")
