"""Building, storing and maintaining the working set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimsift.operators.joins import union_all
from claimsift.operators.working_set import (
    build_count_reports,
    filter_split,
    select_model_inputs,
    preview,
)
from claimsift.plans.prepare import run_extend_pool, run_prepare, run_relabel
from claimsift.runtime.locations import Location
from claimsift.runtime.workspace import create_scratch_folder
from claimsift.schemas import TRAIN
from claimsift.sources.corpus import read_corpus
from claimsift.sources.tables import read_table, table_path
from claimsift.sources.working_set import (
    WORKING_SET_COLUMNS,
    read_working_set,
    write_working_set,
)


def prepare_working_set(spark: SparkSession, tables: str) -> DataFrame:
    """Stage 1: label the corpus, draw a balanced sample, split it and save it."""
    corpus = read_corpus(spark, table_path(tables, "patent_claims"), "train")
    return run_prepare(corpus, create_scratch_folder(spark, "working-set")).select(
        *WORKING_SET_COLUMNS
    )


def store_and_load_split(spark: SparkSession, tables: str) -> DataFrame:
    """Save the working set, then load the train split's model inputs without reading the other splits."""
    return select_model_inputs(
        read_working_set(spark, _prepare_working_set_path(spark, tables), TRAIN)
    )


def working_set_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count working set rows by split, by label and by both, in descending order of count."""
    return build_count_reports(read_table(spark, tables, "working_claims"))


def preview_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five training rows by id as a preview of the training data."""
    return preview(
        filter_split(read_table(spark, tables, "working_claims"), TRAIN), ["id"]
    )


def relabel_working_set(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh a saved working set's labels from the corpus and report the changes."""
    return run_relabel(
        spark,
        _prepare_working_set_path(spark, tables),
        read_table(spark, tables, "patent_claims"),
    )


def extend_pool(spark: SparkSession, tables: str) -> DataFrame:
    """Extend the pool with all claims from the corpus's train split that are not yet in the saved working set."""
    path = _prepare_working_set_path(spark, tables)
    existing_df = read_working_set(spark, path)
    added_df = run_extend_pool(
        spark,
        path,
        read_table(spark, tables, "patent_claims").where("source_split = 'train'"),
    )
    return union_all(
        existing_df.withColumn("added", lit(False)),
        added_df.withColumn("added", lit(True)),
    )


def _prepare_working_set_path(spark: SparkSession, tables: str) -> Location:
    path = create_scratch_folder(spark, "saved") / "working_set"
    write_working_set(read_table(spark, tables, "working_claims"), path)
    return path
