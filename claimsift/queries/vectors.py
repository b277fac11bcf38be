"""Encoding claims and scoring stored vectors with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.models.encoders import DEFAULT_ENCODER, TextEncoder
from claimsift.operators.classifier import score_vectors
from claimsift.operators.embedding import (
    find_claims_without_vector,
    build_vector_examples,
)
from claimsift.operators.model_selection import rank_models
from claimsift.plans.encode import run_encode
from claimsift.runtime.workspace import create_scratch_folder
from claimsift.sources.model_store import iter_models, load_latest_model
from claimsift.sources.tables import read_table


def embed_claim_texts(
    spark: SparkSession, tables: str, encoder: TextEncoder = DEFAULT_ENCODER
) -> DataFrame:
    """Encode every claim once with a frozen encoder, and store the vectors by id."""
    return run_encode(
        read_table(spark, tables, "patent_claims"),
        create_scratch_folder(spark, "vectors"),
        encoder,
    )


def encoding_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Return claims with a missing or invalid vector, which must be encoded before scoring."""
    return find_claims_without_vector(
        read_table(spark, tables, "patent_claims"),
        read_table(spark, tables, "claim_vectors"),
    )


def score_with_saved_model(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the probability, predicted label and uncertainty of each stored vector with the latest saved model."""
    model = load_latest_model(read_table(spark, tables, "saved_models"))
    return score_vectors(read_table(spark, tables, "claim_vectors"), model)


def compare_saved_models(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate all saved models on the same eval split and rank them by F1."""
    examples = build_vector_examples(
        read_table(spark, tables, "working_claims"),
        read_table(spark, tables, "claim_vectors"),
    )
    return rank_models(examples, iter_models(read_table(spark, tables, "saved_models")))
