"""Apply deduplication decisions to a table without shuffling the retained documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, xxhash64
from pyspark.sql.types import IntegralType, NullType

from claimsift.llm.columns import column, sanitize_text
from claimsift.operators.copies import first_per_key
from claimsift.operators.joins import exclude_rows, restrict_rows
from claimsift.runtime.workspace import Store, stored

ROW_KEY_COLUMNS = ("doc_id", "handle")


def build_row_key(docs: DataFrame, key: str, text_col: str) -> list[Column]:
    """Return ``doc_id`` and a ``handle`` hash that distinguishes texts sharing an id. Only integer ids are accepted."""
    if not isinstance(
        id_type := docs.select(column(key)).schema[0].dataType, IntegralType | NullType
    ):
        raise ValueError(
            f"the column {key} must hold integers, not {id_type.simpleString()}"
        )
    doc_id = column(key).cast("bigint")
    return [
        doc_id.alias("doc_id"),
        xxhash64(doc_id, sanitize_text(text_col)).alias("handle"),
    ]


def apply_dedup_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    key: str,
    text_col: str,
    store: Store = stored,
) -> DataFrame:
    """Deduplicate ``docs``. ``decisions`` holds the row key and ``kept`` flag of every row, including duplicates.

    Among rows with the same id and text, one is retained if any is marked ``kept``. Rows with a null id are always
    retained.
    """
    groups = decisions.where(isnotnull("doc_id")).groupBy(*ROW_KEY_COLUMNS)
    key_stats = groups.agg(count("*").alias("n_rows"), F.max("kept").alias("kept"))
    affected_keys = store(key_stats.where(~col("kept") | (col("n_rows") > 1)))
    keyed_docs = docs.select(
        struct("*").alias("doc"), *build_row_key(docs, key, text_col)
    )
    retained = exclude_rows(keyed_docs, affected_keys, ROW_KEY_COLUMNS)
    if not (duplicate_keys := affected_keys.where("kept")).isEmpty():
        deduplicated = first_per_key(
            restrict_rows(keyed_docs, duplicate_keys, ROW_KEY_COLUMNS),
            ROW_KEY_COLUMNS,
            [xxhash64(col("doc").cast("string"))],
        )
        retained = retained.union(deduplicated)
    return retained.select("doc.*")
