"""Preserve annotators' edits when their sheets are regenerated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from claimsift.functions.scores import uncertainty_sort_key
from claimsift.operators.ordering import with_row_number
from claimsift.runtime.workspace import (
    Store,
    interim_tables,
    observe_aggregates,
    stored,
)
from claimsift.schemas import HUMAN_COLUMNS, Key, key_columns


def carry_over_edits(
    sheet_df: DataFrame, previous_df: DataFrame, key: Key = "doc_id"
) -> DataFrame:
    """Return ``sheet_df`` with the annotations of its matching rows in ``previous_df``, including cleared values.

    Rows that share a key are matched one-to-one by uncertainty and then text, which preserves each annotation exactly
    once and avoids join skew. Unmatched rows keep their own values. To prevent data loss, raises ``ValueError`` if an
    annotated row in ``previous_df`` has no match, for example because its claim is no longer queued.
    """
    key = key_columns(key)
    with interim_tables(sheet_df.sparkSession) as store:
        edits_df = _with_match_key(previous_df, key, store).select(
            "_place", struct(*HUMAN_COLUMNS).alias("_entry")
        )
        joined_df = _with_match_key(sheet_df, key, store).join(
            edits_df, "_place", "full"
        )
        is_orphaned = isnull("_serial") & _is_filled(col("_entry"))
        observed_df, get_metrics = observe_aggregates(
            joined_df,
            count_if(is_orphaned),
            F.min(when(is_orphaned, to_json(col("_place.key")))),
        )
        joined_df = stored(observed_df)
    n_orphaned, example_key = get_metrics()
    if n_orphaned:
        raise ValueError(
            f"{n_orphaned} filled rows, such as {example_key}, are no longer queued; name another sheet"
        )
    updates = {
        name: when(isnull("_entry"), col(name)).otherwise(col("_entry")[name])
        for name in HUMAN_COLUMNS
    }
    return (
        joined_df.where(isnotnull("_serial"))
        .withColumns(updates)
        .select(*sheet_df.columns)
    )


def _with_match_key(df: DataFrame, key: list[str], store: Store) -> DataFrame:
    """Add the join key ``_place``: ``key`` plus the row number within that key. Annotated rows sort first on ties."""
    indexed_df = store(df.withColumn("_serial", monotonically_increasing_id()))
    is_blank = (~_is_filled(struct(*HUMAN_COLUMNS))).cast("int")
    order = [
        uncertainty_sort_key(),
        xxhash64("text"),
        is_blank,
        xxhash64(*HUMAN_COLUMNS),
        "_serial",
    ]
    return with_row_number(indexed_df, key, order, "_rank").withColumn(
        "_place", struct(struct(*key).alias("key"), "_rank")
    )


def _is_filled(annotation: Column) -> Column:
    return concat_ws("", *(annotation[name] for name in HUMAN_COLUMNS)) != ""
