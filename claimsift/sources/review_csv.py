"""Read and write review queues and sheets as CSV files compatible with spreadsheets and standard CSV parsers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    struct,
    to_csv,
    url_encode,
)
from pyspark.sql.types import LongType, StructField, StructType

from claimsift.functions.columns import as_column, quoted
from claimsift.functions.scores import uncertainty_sort_key
from claimsift.operators.copies import row_hash
from claimsift.operators.ordering import with_row_number
from claimsift.runtime.locations import Location, PathLike
from claimsift.runtime.session import (
    session_settings,
    shuffle_partitions,
    filter_unset_settings,
)
from claimsift.runtime.workspace import stored
from claimsift.schemas import queue_schema
from claimsift.sources.tables import overwrite_writer
from claimsift.sources.whole_files import write_whole_files

# Standard CSV dialect. By default, Spark escapes quotes with backslashes and trims surrounding whitespace.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
CSV_WRITING = CSV_DIALECT | {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Skip .crc files on local or mounted disks: a manual edit would cause a checksum error on read.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
CSV_READING = CSV_DIALECT | {
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Tens of megabytes of claims, small enough for a single task to sort and write.
ROWS_PER_TASK = 100_000

# Spark's placeholder for null values in partition directory names.
NULL_IN_PATHS = "__HIVE_DEFAULT_PARTITION__"


def write_review_csv(
    df: DataFrame,
    path: PathLike,
    order_by: Sequence[Column | str] | None = None,
    per: str | None = None,
    rows_per_file: int | None = None,
    most_rows: int | None = None,
) -> None:
    """Write one CSV file with a header for each value of the partition column ``per``, overwriting existing output.

    Rows are sorted ascending by ``order_by`` (default: highest ``u`` first). ``path`` is a directory with one partition
    per value, such as ``queue_id=7``. If it ends in ``.csv``, it is a file path or template as in ``write_review_files``.
    Each group produces a single file regardless of size, byte-identical however many tasks write it. Groups are split
    only if ``rows_per_file`` is set, in which case file names sort in row order. ``most_rows`` is an upper bound on the
    row count of ``df``, used to avoid a count.
    """
    partition_cols = [per] if per else []
    if str(path).lower().endswith(".csv"):
        if rows_per_file is not None:
            raise ValueError(
                f"{path} names whole files, so they cannot be cut at {rows_per_file} rows"
            )
        write_review_files(df, path, order_by, per)
    elif rows_per_file is not None:
        if rows_per_file < 1:
            raise ValueError(f"a file must take at least one row, not {rows_per_file}")
        _write_partitioned(
            df,
            path,
            _sort_columns(df, order_by),
            partition_cols,
            rows_per_file,
            _max_group_size(df, partition_cols),
        )
    elif (most_rows is not None and most_rows <= ROWS_PER_TASK) or _max_group_size(
        df, partition_cols
    ) <= ROWS_PER_TASK:
        _write_partitioned(
            df,
            path,
            _sort_columns(df, order_by),
            partition_cols,
            ROWS_PER_TASK,
            ROWS_PER_TASK,
        )
    else:
        # A partitioned overwrite with no rows clears the existing output and leaves an empty directory.
        empty_writer = overwrite_writer(
            df.limit(0).withColumn("_none", lit(0)), path
        ).partitionBy("_none")
        empty_writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).csv(str(path))
        output_dir = f"{path}/{per}={{{per}}}" if per else path
        write_review_files(df, f"{output_dir}/part-00000.csv", order_by, per)


def write_review_files(
    df: DataFrame,
    path: PathLike,
    order_by: Sequence[Column | str] | None = None,
    per: str | None = None,
) -> None:
    """Write all rows to a single CSV file with a header at exactly ``path``, overwriting any existing file.

    If ``per`` is set, write one file per value, using ``path`` as a template: ``sheets/{queue_id}.csv``.
    Other files are untouched, including stale files for values no longer present. Sorting and formatting are distributed.
    """
    spark = df.sparkSession
    target = Location(spark, path)
    placeholder = f"{{{per}}}"
    if per and placeholder not in str(path):
        raise ValueError(
            f"{path} must hold {placeholder}, so that each {per} gets a file of its own"
        )
    if target.is_folder():
        raise FileExistsError(f"{path} is a folder, so it is not replaced by a file")
    data_cols = [name for name in df.columns if name != per]
    file_uri = lit(target.uri())
    sort_keys = {
        f"key{index}": key for index, key in enumerate(_sort_columns(df, order_by))
    }
    lines_df = df.select(
        (
            replace(file_uri, lit(placeholder), _escape_path_value(per))
            if per
            else file_uri
        ).alias("file"),
        _csv_line([col(quoted(name)) for name in data_cols]).alias("line"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    header_df = spark.range(1, numPartitions=1).select(
        file_uri.alias("file"), _csv_line([*map(lit, data_cols)]).alias("line")
    )
    if not per:
        lines_df = lines_df.unionByName(
            header_df.select("file"), allowMissingColumns=True
        )
    write_whole_files(lines_df, list(sort_keys), header_df.first().line)


def read_review_csv(
    spark: SparkSession,
    path: PathLike,
    schema: StructType | None = None,
    per: str | None = None,
) -> DataFrame:
    """Read review files using ``schema`` (default: the queue schema), without schema inference. Empty fields are null.

    ``per`` is the numeric partition column. A mismatched header or malformed record fails the job;
    use ``read_queue_records`` for files that may be malformed.
    """
    schema = schema or queue_schema()
    read_schema = StructType([StructField(per, LongType()), *schema]) if per else schema
    # Limit partition discovery parallelism, or Spark launches a listing task for each single-file directory.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            shuffle_partitions(spark)
        )
    }
    with session_settings(spark, filter_unset_settings(spark, listing_conf)):
        return (
            spark.read.schema(read_schema)
            .options(**CSV_READING)
            .csv(str(path))
            .select(*read_schema.names)
        )


def _sort_columns(
    df: DataFrame, order_by: Sequence[Column | str] | None
) -> list[Column]:
    return [
        *map(as_column, order_by or (uncertainty_sort_key(), "doc_id")),
        row_hash(df),
    ]


def _max_group_size(df: DataFrame, partition_cols: list[str]) -> int:
    return df.groupBy(*partition_cols).count().agg(F.max("count")).first()[0] or 0


def _csv_line(columns: list[Column]) -> Column:
    return concat(to_csv(struct(*columns), CSV_WRITING), lit("\n"))


def _escape_path_value(name: str) -> Column:
    """URL-encode a column's value for use in a file name, preventing path traversal."""
    escaped = url_encode(coalesce(col(name).cast("string"), lit(NULL_IN_PATHS)))
    return replace(replace(escaped, lit("+"), lit("%20")), lit("."), lit("%2E"))


def _write_partitioned(
    df: DataFrame,
    path: PathLike,
    order: list[Column],
    partition_cols: list[str],
    rows_per_file: int,
    max_group_size: int,
) -> None:
    """Sort and write each file in a single task, assigning files of the same group to different tasks."""
    max_file_index = max(max_group_size - 1, 0) // rows_per_file
    ranked_df = (
        _add_rank(df, partition_cols, order)
        if max_file_index
        else df.withColumn("_rank", lit(1))
    )
    n_hash_buckets = shuffle_partitions(df.sparkSession) if partition_cols else 1
    partition_id = pmod(F.hash(*partition_cols, lit(0)), lit(n_hash_buckets)) + floor(
        (col("_rank") - 1) / rows_per_file
    )
    repartitioned_df = ranked_df.repartitionById(
        n_hash_buckets + max_file_index, partition_id.cast("int")
    ).select(*map(quoted, df.columns))
    writer = overwrite_writer(
        repartitioned_df.sortWithinPartitions(*partition_cols, *order), path
    ).partitionBy(*partition_cols)
    writer.options(maxRecordsPerFile=0, **CSV_WRITING).csv(str(path))


def _add_rank(
    df: DataFrame, partition_cols: list[str], order: list[Column]
) -> DataFrame:
    """Add ``_rank``, the row number within each group.

    A materialized row ID breaks ties so duplicate rows can span range partitions. Their order does not affect the output.
    """
    indexed_df = stored(df.withColumn("_serial", monotonically_increasing_id()))
    return with_row_number(indexed_df, partition_cols, [*order, "_serial"], "_rank")
