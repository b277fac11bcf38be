"""Jobs that encode and score the full corpus."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from claimsift.models.encoders import TextEncoder, is_expensive
from claimsift.operators.classifier import fit_classifier, with_prediction_columns
from claimsift.operators.copies import one_per_key
from claimsift.operators.embedding import (
    BATCH_SIZE,
    embed_text,
    find_unencoded_claims,
    score_text,
)
from claimsift.operators.labeling import silver_label
from claimsift.operators.working_set import filter_split, select_model_inputs
from claimsift.runtime.locations import Location, PathLike
from claimsift.runtime.session import repartition_if_small
from claimsift.schemas import FLAG_PREFIX, LABEL, TRAIN, require_columns
from claimsift.sources.batches import iter_pending_batches
from claimsift.sources.tables import read_or_empty, write_table

log = logging.getLogger(__name__)

# Number of claims encoded per core between checkpoints.
_EXPENSIVE_CHECKPOINT_ROWS = 50_000
_CHEAP_CHECKPOINT_ROWS = 10_000_000


def run_encode(
    corpus: DataFrame,
    vectors_path: PathLike,
    encoder: TextEncoder,
    batch_size: int = BATCH_SIZE,
    save_every: int | None = None,
) -> DataFrame:
    """Encode the claims missing from the table at ``vectors_path``, and return the full table of ids and vectors.

    Vectors are saved about every ``save_every`` claims (the default scales with cluster size), so an interrupted run
    can resume. Each batch reads its text directly from the corpus, and the saved ids track progress. The table records
    the ``identity`` of the encoder that created it and rejects any other, because vectors from different models are
    not comparable. Encoders without an identity cannot be distinguished.
    """
    spark = corpus.sparkSession
    claims = require_columns(corpus, ["id", "text"], "the corpus").select("id", "text")

    def encode_claims(df: DataFrame) -> DataFrame:
        return embed_text(df, encoder, batch_size=batch_size).drop("text")

    _ensure_encoder_matches(encoder, Location(spark, vectors_path))
    schema = encode_claims(claims).schema
    existing_vectors = read_or_empty(spark, vectors_path, schema)
    pending, n_pending = find_unencoded_claims(claims, existing_vectors)
    if not n_pending:
        return existing_vectors
    rows_per_core = (
        _EXPENSIVE_CHECKPOINT_ROWS if is_expensive(encoder) else _CHEAP_CHECKPOINT_ROWS
    )
    checkpoint_rows = (
        save_every or rows_per_core * spark.sparkContext.defaultParallelism
    )
    for batch in (
        iter_pending_batches(claims, existing_vectors, "id", checkpoint_rows)
        if n_pending > checkpoint_rows
        else [pending]
    ):
        encode_claims(repartition_if_small(batch)).write.mode("append").parquet(
            str(vectors_path)
        )
    return read_or_empty(spark, vectors_path, schema)


def run_classify_corpus(
    working: DataFrame,
    corpus: DataFrame,
    scores_path: PathLike,
    encoder: TextEncoder,
    batch_size: int = BATCH_SIZE,
    flag_prefix: str = FLAG_PREFIX,
) -> DataFrame:
    """Fit a classifier on the train split, score every claim from its text alone and write one row per id."""
    train = select_model_inputs(filter_split(working, TRAIN))
    model = fit_classifier(embed_text(train, encoder, batch_size=batch_size))
    claims = silver_label(corpus, flag_prefix).select(
        "id", "source_split", LABEL, "text"
    )
    # Deduplicate after scoring, when the text has been dropped and rows are small.
    scored = score_text(claims, encoder, model, batch_size=batch_size).drop("text")
    return write_table(with_prediction_columns(one_per_key(scored, "id")), scores_path)


def _ensure_encoder_matches(encoder: TextEncoder, table: Location) -> None:
    identity = getattr(encoder, "identity", None) or "an unnamed encoder"
    marker = table / "_encoder"
    if table.exists() and (not table.is_folder() or table.count("[!_.]*")):
        if not table.count("_encoder"):
            log.warning(
                "%s does not say which encoder made it, so it is taken to be from %s",
                table,
                identity,
            )
        elif (saved_identity := marker.read_note()) != identity:
            raise ValueError(
                f"{table} holds the vectors of {saved_identity}, so those of {identity} need another table"
            )
    else:
        marker.write_note(identity)
