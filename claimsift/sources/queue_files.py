"""Parse queues and sheets returned by reviewers or external tools, which may be truncated or edited."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from claimsift.functions.columns import with_optimizer_barrier
from claimsift.functions.csv_text import (
    parse_csv_cells,
    split_csv_records,
    decimal_number,
    quotes_are_closed,
    signed_number,
    whole_number,
)
from claimsift.operators.joins import attach_results
from claimsift.runtime.locations import Location, PathLike
from claimsift.runtime.workspace import stored
from claimsift.schemas import QUEUE_COLUMNS, SHEET_COLUMNS, queue_schema, sheet_schema
from claimsift.sources.csv_records import read_csv_records
from claimsift.sources.review_csv import NULL_IN_PATHS
from claimsift.sources.tables import write_table

type CellReaders = Mapping[str, Callable[[Column], Column]]

_QUEUE_CELL_READERS: CellReaders = {
    "bigint": whole_number,
    "double": decimal_number,
    "string": lambda cell: cell,
}
_SHEET_CELL_READERS: CellReaders = _QUEUE_CELL_READERS | {
    dtype: partial(signed_number, data_type=dtype) for dtype in ("int", "bigint")
}
_REQUIRED_HEADER_COLUMNS = ["doc_id", "human_label_is_green"]


def read_queue_records(
    files: DataFrame, file_id_col: str = "file_id", content_col: str = "csv_text"
) -> DataFrame:
    """Parse the CSV text in ``content_col`` into one row per record. ``record_no`` starts at 1 after the header.

    Valid records have the six queue columns in their declared types. Malformed records have their ``raw_record`` and
    a ``defect``: ``open_quote``, ``wrong_cell_count`` or ``bad_doc_id``. A corrupt file never affects other files.
    """
    records = files.select(
        file_id_col,
        posexplode(split_csv_records(col(content_col))).alias(
            "record_no", "raw_record"
        ),
    )
    return _parse_records(
        records,
        file_id_col,
        lit(list(QUEUE_COLUMNS)),
        queue_schema(),
        _QUEUE_CELL_READERS,
    )


def read_edited_sheets(
    spark: SparkSession, paths: Sequence[PathLike], schema: StructType | None = None
) -> DataFrame:
    """Parse spreadsheet exports at or below ``paths`` like ``read_queue_records``, with ``file`` as the file id.

    The columns of ``schema`` are matched by name against each file's header. Any column order and extra columns are
    accepted, and missing columns are null, so edited queues can be read too. If ``doc_id`` or the human label column
    is missing, every record in the file gets the defect ``unknown_header``.
    """
    records = stored(read_csv_records(spark, paths))
    headers = records.where(col("record_no") == 0).select(
        "file", parse_csv_cells(col("raw_record")).alias("header")
    )
    records_with_header = attach_results(records, headers, "file")
    return _parse_records(
        records_with_header,
        "file",
        col("header"),
        schema or sheet_schema(),
        _SHEET_CELL_READERS,
    )


def read_existing_sheets(
    df: DataFrame, path: PathLike, per: str | None = None
) -> DataFrame | None:
    """Read the sheets that writing ``df`` to ``path`` would overwrite, or return None if nothing exists there.

    The numeric partition column ``per`` is parsed from the file paths. Raises on a malformed record, since it may
    contain reviewer input.
    """
    spark, placeholder = df.sparkSession, f"{{{per}}}"
    has_placeholder = bool(per) and placeholder in str(path)
    path_glob = str(path).replace(placeholder, "*") if has_placeholder else str(path)
    if not Location(spark, path_glob).matches_any():
        return None
    records = read_edited_sheets(
        spark, [path_glob], sheet_schema(df.schema["doc_id"].dataType)
    )
    if per:
        prefix, *suffixes = (
            str(path) if has_placeholder else f"{per}={placeholder}/"
        ).split(placeholder)
        path_regex = "/" + rf"(0|-?[1-9]\d*|{NULL_IN_PATHS})".join(
            map(re.escape, [prefix.rpartition("/")[2], *suffixes])
        )
        partition_value = regexp_extract("file", f".*{path_regex}", 1).try_cast(
            "bigint"
        )
        records = (
            records.where(col("file").rlike(f"{path_regex}$"))
            if has_placeholder
            else records
        )
        records = records.withColumn(per, partition_value)
    if has_placeholder:
        # Wrap the join key in a struct to make the join null-safe.
        join_key = struct(col(per).cast("bigint").alias(per)).alias("_group")
        records = attach_results(
            records.select("*", join_key),
            df.select(join_key).distinct(),
            "_group",
            "inner",
        )
    if (
        malformed := records.where(isnotnull("defect"))
        .select("file", "record_no", "defect")
        .sort("file")
        .first()
    ):
        raise ValueError(
            f"record {malformed.record_no} of {malformed.file} cannot be read ({malformed.defect}); mend it first"
        )
    return records.select(*([per] if per else []), *SHEET_COLUMNS)


def import_queue_files(files: DataFrame, path: PathLike) -> tuple[DataFrame, DataFrame]:
    """Parse the files once into ``quarantined=false`` and ``quarantined=true`` under ``path``; return both parts."""
    records = read_queue_records(files).withColumn(
        "quarantined", col("defect").isNotNull()
    )
    written_df = write_table(records, path, ["quarantined"])
    valid_df = written_df.where(~col("quarantined")).select("file_id", *QUEUE_COLUMNS)
    return valid_df, written_df.where("quarantined").select(
        "file_id", "record_no", "defect", "raw_record"
    )


def _parse_records(
    records: DataFrame,
    file_id_col: str,
    header: Column,
    schema: StructType,
    readers: CellReaders,
) -> DataFrame:
    def get_cell(name: str) -> Column:
        return get("cells", array_position(header, name).cast("int") - 1)

    cells_df = records.where(col("record_no") > 0).withColumn(
        "cells", with_optimizer_barrier(parse_csv_cells(col("raw_record")))
    )
    typed_cols = {
        field.name: readers[field.dataType.simpleString()](get_cell(field.name))
        for field in schema
    }
    defect = (
        when(
            size(array_except(lit(_REQUIRED_HEADER_COLUMNS), header)) > 0,
            "unknown_header",
        )
        .when(~quotes_are_closed(col("raw_record")), "open_quote")
        .when(size("cells") != size(header), "wrong_cell_count")
        .when(col("doc_id").isNull(), "bad_doc_id")
    )
    is_valid = col("defect").isNull()
    return (
        cells_df.withColumns(typed_cols)
        .withColumn("defect", defect)
        .select(
            file_id_col,
            "record_no",
            *(when(is_valid, col(name)).alias(name) for name in schema.names),
            "defect",
            when(~is_valid, col("raw_record")).alias("raw_record"),
        )
    )
