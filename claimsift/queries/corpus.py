"""Queries for loading and labelling the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators.labeling import (
    applicant_class_counts,
    filter_class_with_flags,
    flag_report,
    select_flags,
    silver_label,
)
from claimsift.runtime.workspace import create_scratch_folder
from claimsift.schemas import LABEL
from claimsift.sources.corpus import read_corpus, stage_corpus
from claimsift.sources.tables import read_table, write_table


def load_corpus_split(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the corpus by source split, then load the train split's id, text and green flags."""
    staging_path = create_scratch_folder(spark, "corpus")
    stage_corpus(read_table(spark, tables, "patent_claims"), staging_path)
    return select_flags(read_corpus(spark, staging_path, "train"), key=["id", "text"])


def silver_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus with a weak green label derived from each row's classification flags."""
    labelled = silver_label(read_table(spark, tables, "patent_claims"))
    return write_table(labelled, create_scratch_folder(spark, "labelled")).select(
        "id", "source_split", LABEL
    )


def export_green_claims(spark: SparkSession, tables: str) -> DataFrame:
    """Write all green claims with the flags that determined their label."""
    green = filter_class_with_flags(read_table(spark, tables, "patent_claims"), value=1)
    return write_table(
        green.select("id", "applicant_id", "text", "green_flags"),
        create_scratch_folder(spark, "green"),
    )


def flag_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Count how often each green flag is set, negative or missing, and how often it determines the label."""
    return flag_report(read_table(spark, tables, "patent_claims"))


def class_counts_by_applicant(spark: SparkSession, tables: str) -> DataFrame:
    """Count total and green claims per applicant and year to show how the green class is distributed."""
    return applicant_class_counts(read_table(spark, tables, "patent_claims"))
