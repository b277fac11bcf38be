"""Queries for reproducible random sampling of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import sampling
from claimsift.operators.labeling import claim_labels, silver_label
from claimsift.operators.working_set import select_model_inputs
from claimsift.schemas import CLASS_SIZE, LABEL
from claimsift.sources.tables import read_table


def exact_size_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Sample exactly 25,000 rows or half of the corpus, whichever is smaller."""
    corpus = read_table(spark, tables, "patent_claims").select(
        "id", "applicant_id", "text"
    )
    return sampling.sample_exact(corpus, min(CLASS_SIZE, corpus.count() // 2))


def balance_whole_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Keep all minority class rows and downsample the majority class to exactly the same size."""
    labelled = select_model_inputs(
        silver_label(read_table(spark, tables, "patent_claims"))
    )
    return sampling.balanced_sample(labelled, n_per_class=None)


def approximate_balanced_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Flag all minority class claims and roughly as many majority class claims. Use when exact sizes do not matter."""
    return sampling.thin_larger_class(
        claim_labels(read_table(spark, tables, "patent_claims"))
    )


def shuffle_and_number(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each corpus row a zero-based index in random order."""
    return sampling.row_position(
        read_table(spark, tables, "patent_claims").select("id", "text")
    )


def fraction_and_remainder(spark: SparkSession, tables: str) -> DataFrame:
    """Return all corpus rows, with exactly 70% flagged as sampled."""
    return sampling.mark_sampled_rows(
        read_table(spark, tables, "patent_claims").select("id"), sampling.TRAIN_SHARE
    )


def three_way_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split the labelled corpus into train, eval and pool sets in an exact 70/15/15 ratio."""
    return sampling.three_way_split(
        silver_label(read_table(spark, tables, "patent_claims")).select("id", LABEL)
    )
