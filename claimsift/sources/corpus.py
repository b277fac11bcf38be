"""Read and write the raw corpus, partitioned by the publisher's split."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimsift.runtime.locations import Location, PathLike
from claimsift.schemas import require_columns
from claimsift.sources.bucketed import BucketedTable, is_bucketed, read_bucketed
from claimsift.sources.review_csv import CSV_READING, CSV_WRITING
from claimsift.sources.snapshots import file_snapshot
from claimsift.sources.tables import overwrite_writer

SOURCE_SPLIT = "source_split"
CORPUS_FORMATS = ("parquet", "orc", "json", "csv")


def stage_corpus(corpus: DataFrame, root: PathLike, format: str = "parquet") -> None:
    """Write all columns, partitioned by source split, overwriting any existing output."""
    require_columns(corpus, ["id", "text", SOURCE_SPLIT], "the corpus")
    options = CSV_WRITING if format == "csv" else {}
    overwrite_writer(corpus, root).partitionBy(SOURCE_SPLIT).format(format).save(
        str(root), **options
    )


def read_corpus(
    spark: SparkSession,
    root: PathLike,
    split: str | None = "train",
    format: str = "parquet",
) -> DataFrame:
    """Read all columns of one source split, or of the whole corpus if ``split`` is ``None``.

    If ``root`` has directories or files named after the split, such as ``source_split=train``, ``train`` or
    ``train-00000.parquet``, only those are read. Otherwise it must be a table, optionally bucketed, with a
    ``source_split`` column. Raises if the split, ``id`` or ``text`` is missing.
    """
    # The flag columns are not known in advance, so text formats need an extra pass for schema inference.
    options = CSV_READING | {"inferSchema": "true"} if format == "csv" else {}
    reader = spark.read.format(format).options(**options)
    if is_bucketed(spark, root):
        corpus = read_bucketed_corpus(spark, root, split).rows()
    elif split is None:
        corpus = reader.load(str(root))
    elif paths := _find_split_paths(split, Location(spark, root)):
        corpus = reader.load(paths).withColumn(SOURCE_SPLIT, lit(split))
    else:
        corpus = reader.load(str(root))
        corpus = corpus.where(_split_filter(corpus, split, root))
    return require_columns(corpus, ["id", "text"], "the corpus")


def read_bucketed_corpus(
    spark: SparkSession, root: PathLike, split: str | None = "train"
) -> BucketedTable:
    """Read a corpus written by ``write_bucketed``, filtered to ``split`` unless it is ``None``."""
    corpus = read_bucketed(spark, root)
    return (
        corpus
        if split is None
        else corpus.where(_split_filter(corpus.folded, split, root))
    )


def corpus_snapshot(
    spark: SparkSession, root: PathLike, split: str | None = "train"
) -> str:
    """Return the ``file_snapshot`` of the files that ``read_corpus`` reads for this split."""
    return file_snapshot(
        spark, (split and _find_split_paths(split, Location(spark, root))) or [root]
    )


def _split_filter(corpus: DataFrame, split: str, root: PathLike) -> Column:
    in_split = col(SOURCE_SPLIT) == split
    if SOURCE_SPLIT not in corpus.columns or corpus.where(in_split).isEmpty():
        raise ValueError(f"the corpus at {root} has no split {split!r}")
    return in_split


def _find_split_paths(split: str, root: Location) -> list[str]:
    escaped = re.sub(r"\W", r"\\\g<0>", split)
    pattern = f"{{{SOURCE_SPLIT}={escaped},{escaped},{escaped}-[0-9]*,{escaped}.?*}}"
    root_path = str(root)
    return [f"{root_path}/{name}" for name in root.names(pattern)]
