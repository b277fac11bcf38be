"""Text embedding and scoring, and joins between stored vectors and claims."""

from collections.abc import Callable, Iterator
from itertools import batched
from uuid import UUID, uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit

from claimsift.functions.vectors import is_valid_vector, sigmoid, vector_invalid_reason
from claimsift.models.encoders import EncodeBatch, TextEncoder, is_expensive
from claimsift.models.linear import LinearModel
from claimsift.operators.copies import deduplicate_with_counts, one_per_key
from claimsift.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    exclude_rows,
    prefilter_by_keys,
    restrict_rows,
    deduplicate_wide_table,
)
from claimsift.runtime.session import shuffle_partitions
from claimsift.runtime.workspace import stored
from claimsift.schemas import LABEL, VECTOR_WIDTH

BATCH_SIZE = 32

# The id bitmap passes through the driver on every use, so prefiltering only pays off if it drops most vectors.
_VECTORS_PER_ROW_WORTH_THINNING = 2


def embed_text(
    df: DataFrame,
    encoder: TextEncoder,
    text: str = "text",
    batch_size: int = BATCH_SIZE,
    out: str = "embedding",
) -> DataFrame:
    """Add an embedding column. Full texts are encoded in batches of ``batch_size``, with nulls as empty strings."""

    def to_list_array(vectors: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1],
            vectors.ravel(),
        )

    return _repartition_for_encoder(encoder, df).withColumn(
        out, _encode_column(text, encoder, batch_size, to_list_array, "array<float>")
    )


def score_text(
    df: DataFrame,
    encoder: TextEncoder,
    model: LinearModel,
    text: str = "text",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add ``p_green`` like ``embed_text`` followed by ``predict_probability``, but keep the vectors inside the UDF."""

    def compute_log_odds(vectors: np.ndarray) -> pa.Array:
        # Unlike a matrix product, a row-wise sum adds in the same order for every row, so equal texts get equal scores.
        margins = model.intercept + (vectors * np.array(model.weights)).sum(axis=1)
        return pa.array(margins, mask=~np.isfinite(margins))

    margin = _encode_column(text, encoder, batch_size, compute_log_odds, "double")
    return _repartition_for_encoder(encoder, df).withColumn("p_green", sigmoid(margin))


def find_unencoded_claims(
    claims: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, int]:
    """Return the deduplicated claims that have no row in ``vectors``, and their count.

    Missing claims are identified from the id column alone. To avoid shuffling the texts, claims are then filtered by
    the missing ids or the already encoded ids, whichever set is smaller.
    """
    if not vectors.isEmpty():
        missing_ids = stored(
            claims.select("id").distinct().join(vectors, "id", "left_anti")
        )
        n_missing = missing_ids.count()
        n_encoded = vectors.count()
        if n_missing <= n_encoded:
            claims = restrict_rows(claims, missing_ids, "id", n_missing)
        else:
            claims = exclude_rows(claims, vectors, "id", n_encoded)
    return deduplicate_wide_table(claims, "id")


def find_claims_without_vector(
    corpus: DataFrame, vectors: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Return the deduplicated claims whose vector is missing or invalid, with the text to encode and the ``reason``."""
    validated = vectors.select(
        "id",
        coalesce(vector_invalid_reason(col("embedding"), width), lit("none")).alias(
            "reason"
        ),
    )
    reasons = (
        corpus.select("id")
        .distinct()
        .join(validated, "id", "left")
        .fillna("missing", "reason")
    )
    backlog = stored(reasons.where(col("reason") != "none"))
    n_claims = backlog.count()
    texts = corpus.select("id", coalesce("text", lit("")).alias("text"))
    if n_claims > BROADCAST_ROWS:
        return one_per_key(
            prefilter_by_keys(texts, backlog, "id", n_claims), "id"
        ).join(backlog, "id")
    claims, _ = deduplicate_wide_table(texts, "id")
    return claims.join(broadcast(backlog), "id")


def build_vector_examples(
    working_set: DataFrame, vectors: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Join the working set to its valid stored vectors, returning ``id``, ``split``, label, ``n_copies``, ``embedding``.

    Duplicate rows are collapsed and counted in ``n_copies``, which fitting and evaluation use as a sample weight.
    A small working set is broadcast to avoid shuffling the vectors. For a large one, a much larger vector table is
    prefiltered by id before the join.
    """
    n_rows = working_set.count()
    examples = broadcast_if_small(
        deduplicate_with_counts(
            working_set.select("id", "split", LABEL), ["id", "split"]
        ),
        n_rows,
    )
    if (
        n_rows > BROADCAST_ROWS
        and vectors.count() > _VECTORS_PER_ROW_WORTH_THINNING * n_rows
    ):
        vectors = prefilter_by_keys(vectors, working_set, "id", n_rows)
    return examples.join(
        vectors.select("id", "embedding").where(
            is_valid_vector(col("embedding"), width)
        ),
        "id",
    )


def _repartition_for_encoder(encoder: TextEncoder, df: DataFrame) -> DataFrame:
    """Repartition ``df`` if the encoder is expensive.

    Spark sizes tasks by bytes, which would leave hours of neural model inference on a few cores.
    """
    return (
        df.repartition(shuffle_partitions(df.sparkSession))
        if is_expensive(encoder)
        else df
    )


def _encode_column(
    text: str,
    encoder: TextEncoder,
    batch_size: int,
    postprocess: Callable[[np.ndarray], pa.Array],
    result_type: str,
) -> Column:
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, not {batch_size}")
    model_key = uuid4()

    @arrow_udf(result_type)
    def encode_texts(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = None
        for chunk in chunks:
            encode = encode or _get_or_load_encoder(encoder, model_key)
            batches = batched(chunk.fill_null("").to_pylist(), batch_size)
            yield pa.concat_arrays(
                [postprocess(_encode_batch(encode, list(batch))) for batch in batches]
            )

    # Mark the UDF non-deterministic so that the optimiser never re-evaluates the model for a filter.
    return encode_texts.asNondeterministic()(text)


def _get_or_load_encoder(encoder: TextEncoder, model_key: UUID) -> EncodeBatch:
    """Return the batch encoding function. Expensive encoders are cached in the Python worker across tasks."""
    if not is_expensive(encoder):
        return encoder.load()
    # Import lazily so that workers with a cheap encoder do not load all of MLlib.
    from pyspark.ml.model_cache import ModelCache

    if ModelCache.get(model_key) is None:
        ModelCache.add(model_key, encoder.load())
    return ModelCache.get(model_key)


def _encode_batch(encode: EncodeBatch, texts: list[str]) -> np.ndarray:
    vectors = np.asarray(encode(texts), dtype=np.float32)
    if vectors.ndim != 2 or len(vectors) != len(texts):
        raise ValueError(
            f"the encoder must return one row per text, but gave {vectors.shape} for {len(texts)}"
        )
    return vectors
