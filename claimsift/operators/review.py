"""Selection and formatting of claims for human review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    sha2,
)

from claimsift.functions.scores import uncertainty_sort_key, uncertainty_score
from claimsift.operators.copies import one_per_key
from claimsift.operators.joins import broadcast_if_small, fetch_rows, restrict_rows
from claimsift.operators.ordering import make_range_bucketizer, with_row_number, top_k
from claimsift.runtime.workspace import checkpoint
from claimsift.schemas import HUMAN_COLUMNS, QUEUE_SIZE, SHEET_COLUMNS, Key, key_columns

PERCENTILES = (10, 50, 90, 95, 99)

# A percentile's rank error is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 10_000


def with_uncertainty(df: DataFrame, probability_col: str = "p_green") -> DataFrame:
    """Add the uncertainty ``u``: 1 at a probability of 0.5, 0 at 0 or 1, and null for invalid probabilities."""
    return df.withColumn("u", uncertainty_score(probability_col))


def top_uncertain(
    df: DataFrame, key: Key = "id", k: int = QUEUE_SIZE, per: Key = ()
) -> DataFrame:
    """Return the ``k`` rows with the highest ``u`` in each ``per`` group, numbered by ``review_rank``.

    Ties are broken by ascending key, and rows with null ``u`` sort last.
    """
    return top_k(
        df,
        key_columns(per),
        [uncertainty_sort_key(), *key_columns(key)],
        k,
        "review_rank",
    )


def top_uncertain_with_text(
    scored: DataFrame, texts: DataFrame, k: int = QUEUE_SIZE
) -> DataFrame:
    """Run ``top_uncertain`` without the ``text`` column, then join it back so that only ``k`` texts are fetched.

    ``texts`` is any DataFrame containing the texts, such as the scoring input. The join key is the text digest,
    because ids may not be unique.
    """
    digest = sha2("text", 256).alias("text_digest")
    top_df = checkpoint(
        top_uncertain(scored.select("*", digest).drop("text"), ["id", "text_digest"], k)
    )
    matched_texts = one_per_key(
        restrict_rows(texts.select(digest, "text"), top_df, "text_digest", k),
        "text_digest",
    )
    return matched_texts.join(top_df, "text_digest", "right").drop("text_digest")


def rank_by_uncertainty(df: DataFrame, key: Key = "id", per: Key = ()) -> DataFrame:
    """Deduplicate by key and rank all rows in each group, using the same order as ``top_uncertain``."""
    key, per = key_columns(key), key_columns(per)
    order = [uncertainty_sort_key(), *key]
    return with_row_number(
        one_per_key(df, [*per, *key]),
        per,
        order,
        "review_rank",
        make_range_bucketizer(df, [*per, *order]),
    )


def with_claim_text(df: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add each claim's ``text``, or null if not in the corpus. ``df`` is read repeatedly, so materialize it first."""
    return df.join(fetch_rows(corpus.select("id", "text"), df, "id"), "id", "left")


def review_queue(df: DataFrame, keep: Key = ()) -> DataFrame:
    """Select the ``keep`` columns, then the six queue columns. Labels are omitted to avoid biasing the annotator."""
    blank_cols = [lit("").alias(name) for name in HUMAN_COLUMNS]
    return df.select(
        *key_columns(keep),
        col("id").alias("doc_id"),
        "text",
        "p_green",
        "u",
        *blank_cols,
    )


def build_review_sheet(df: DataFrame, keep: Key = ()) -> DataFrame:
    """Select the ``keep`` columns, then the nine sheet columns, with the annotation columns last."""
    return df.select(*key_columns(keep), *SHEET_COLUMNS)


def uncertainty_percentiles(
    df: DataFrame, per: Key, percents: Sequence[float] = PERCENTILES
) -> DataFrame:
    """Return the exact row count ``n_claims`` and the approximate ``u`` percentile ``u_cut`` per group and ``pct``."""
    per = key_columns(per)
    thresholds = percentile_approx(
        "u", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    return (
        df.groupBy(*per)
        .agg(count("*").alias("n_claims"), thresholds.alias("u_cut"))
        .withColumn("pct", lit(list(percents)))
        .select(*per, "n_claims", inline(arrays_zip("pct", "u_cut")))
        .select(*per, "pct", "n_claims", "u_cut")
    )


def flag_for_review(df: DataFrame, per: Key, percent: float = 5) -> DataFrame:
    """Set ``needs_review`` on roughly the most uncertain ``percent`` of each group. Tied claims get the same flag."""
    per = key_columns(per)
    # An approximate percentile can change when recomputed, so checkpoint it: all tasks must see the same threshold.
    thresholds = checkpoint(
        uncertainty_percentiles(df, per, [100 - percent]).select(*per, "u_cut")
    )
    joined = df.join(broadcast_if_small(thresholds, thresholds.count()), per)
    return joined.withColumn("needs_review", col("u") >= col("u_cut")).drop("u_cut")
