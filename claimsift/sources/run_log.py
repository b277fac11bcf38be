"""The append-only evaluation log, stored as CSV files partitioned by entry.

The entry name is stored in the partition directory name, so the files keep their five columns and a restarted job can
still detect what it has already logged. If the log exists as a single CSV file, records are instead appended by
rewriting that file under a lock.
"""

from __future__ import annotations

from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    to_csv,
)
from pyspark.sql.types import StructType

from claimsift.runtime.locations import Location, PathLike
from claimsift.schemas import LOG_COLUMNS, require_columns
from claimsift.sources.review_csv import CSV_READING, CSV_WRITING
from claimsift.sources.tables import empty_table

LOG_HEADER = ("timestamp", "run_type", "precision", "recall", "f1_score")
_FILE_SCHEMA = "timestamp string, run_type string, precision double, recall double, f1_score double"


def check_log_appendable(spark: SparkSession, path: PathLike) -> None:
    """Raise if records cannot be appended at ``path``, so that a run fails fast instead of at the end."""
    log = Location(spark, path)
    if log.exists() and not log.is_folder():
        header = (
            log.read_note()
            .removeprefix("\N{BYTE ORDER MARK}")
            .partition("\n")[0]
            .strip()
            .replace('"', "")
        )
        if header != ",".join(LOG_HEADER):
            raise ValueError(
                f"{path} is no evaluation log, as its header is not {','.join(LOG_HEADER)}"
            )
        log.change_note(lambda text: text)


def create_log_file(records: DataFrame, path: PathLike) -> None:
    """Create a single-file CSV log containing ``records`` in timestamp order."""
    log = Location(records.sparkSession, path)
    if log.exists():
        raise FileExistsError(f"{path} exists already")
    log.write_note(",".join(LOG_HEADER) + "\n")
    append_metrics_log(records, path)


def append_metrics_log(
    records: DataFrame, path: PathLike, entry: Column | str | None = None
) -> None:
    """Append records to the log, creating it if needed. Entries that are already logged are skipped.

    ``entry`` is the idempotency key: one name for all records or a column that names each. Without it, records are
    always appended.
    """
    require_columns(records, LOG_COLUMNS, "the log record")
    log = Location(records.sparkSession, path)
    if log.exists() and not log.is_folder():
        _append_to_file(records, log, entry)
        return
    entry_name = lit(uuid4().hex if entry is None else entry).cast("string")
    new_df = records.select(*LOG_COLUMNS, entry_name).toDF(*LOG_HEADER, "entry")
    existing_df = _read_log_csv(
        records.sparkSession, path, f"{_FILE_SCHEMA}, entry string"
    )
    if isinstance(entry, Column):
        new_df = new_df.join(existing_df, "entry", "left_anti").repartition("entry")
    elif (
        entry is not None
        and log.count()
        and not existing_df.where(col("entry") == entry_name).isEmpty()
    ):
        return
    else:
        new_df = new_df.coalesce(1)
    sorted_df = new_df.sortWithinPartitions("entry", "timestamp")
    sorted_df.write.mode("append").partitionBy("entry").options(**CSV_WRITING).csv(
        str(path)
    )


def read_metrics_log(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read all records from a log directory or from a single CSV file with the log header."""
    return (
        _read_log_csv(spark, path, _FILE_SCHEMA)
        .select(*LOG_HEADER)
        .toDF(*LOG_COLUMNS)
        .fillna("")
    )


def _append_to_file(
    records: DataFrame, log: Location, entry: Column | str | None
) -> None:
    """Append to a single-file log from the driver, since it has one line per run regardless of data size.

    A named entry is first written to a sidecar file with its target offset, so a restart does not append it twice.
    """
    check_log_appendable(log.spark, log)
    line = concat(to_csv(struct(*LOG_COLUMNS), CSV_WRITING), lit("\n"))
    entries = records.groupBy(lit(entry).cast("string")).agg(
        array_join(sort_array(collect_list(line)), "")
    )
    sorted_entries = sorted(entries.collect(), key=lambda row: row[1])

    def append_entries(text: str) -> str:
        for entry_name, lines in sorted_entries:
            if entry_name is not None:
                sidecar = (
                    log.parent / f"{log.name}.entries" / quote(entry_name, safe="")
                )
                if not sidecar.exists():
                    sidecar.write_note(f"{len(text)} {lines}")
                offset, _, lines = sidecar.read_note().partition(" ")
                if lines in text[int(offset) :]:
                    continue
            text += lines if text.endswith("\n") else f"\n{lines}"
        return text

    log.change_note(append_entries)


def _read_log_csv(spark: SparkSession, path: PathLike, schema: str) -> DataFrame:
    if not Location(spark, path).exists():
        return empty_table(spark, StructType.fromDDL(schema))
    return spark.read.schema(schema).options(**CSV_READING).csv(str(path))
