"""The working set: labelled claims in train, eval and pool splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping,
    lit,
    row_number,
    when,
)

from claimsift.operators.joins import attach_results, exclude_rows, fetch_rows
from claimsift.operators.labeling import silver_label
from claimsift.schemas import FLAG_PREFIX, LABEL, POOL, Key, key_columns


def filter_split(df: DataFrame, name: str) -> DataFrame:
    """Return the rows whose ``split`` exactly matches ``name``."""
    return df.where(col("split") == name)


def tag_split(df: DataFrame, name: str) -> DataFrame:
    """Set ``split`` to ``name`` on every row."""
    return df.withColumn("split", lit(name))


def select_model_inputs(
    df: DataFrame, key: Key = "id", text: str = "text", label: str = LABEL
) -> DataFrame:
    """Select the key, text and label columns."""
    return df.select(*key_columns(key), text, label)


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order, for manual inspection."""
    return df.orderBy(*order_by).limit(n)


def split_counts(df: DataFrame) -> DataFrame:
    """Count rows per split, largest first."""
    return _count_rows(df, "split").orderBy(desc("n_rows"), "split")


def label_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count rows per class, largest first."""
    return _count_rows(df, label).orderBy(desc("n_rows"), label)


def split_label_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count rows per class within each split, largest first."""
    return _count_rows(df, "split", label).orderBy("split", desc("n_rows"), label)


def build_count_reports(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count rows by split, by label and by both in a single scan, as three reports with numbered lines."""
    report = (
        when(grouping(label) == 1, "split")
        .when(grouping("split") == 1, "label")
        .otherwise("split_label")
    ).alias("report")
    counts = (
        _count_rows(df, "split", label)
        .groupingSets([["split"], [label], ["split", label]], "split", label)
        .agg(report, F.sum("n_rows").alias("n_rows"))
    )
    split_sort_key = when(col("report") == "split_label", col("split"))
    window = Window.partitionBy("report").orderBy(
        split_sort_key, desc("n_rows"), "split", label
    )
    return counts.select(
        "report", row_number().over(window).alias("line_no"), "split", label, "n_rows"
    )


def relabel(
    working: DataFrame, corpus: DataFrame, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Update each row's label from ``corpus``, keeping the previous value in ``old_label``.

    ``status`` is ``same``, ``changed`` or ``missing``. A missing claim is no longer in the corpus and keeps its label.
    """
    old, new = col("old_label"), col(LABEL)
    labels = fetch_rows(silver_label(corpus, prefix).select("id", LABEL), working, "id")
    joined = attach_results(working.withColumnRenamed(LABEL, "old_label"), labels, "id")
    status = when(new.isNull(), "missing").when(new == old, "same").otherwise("changed")
    return joined.withColumns({LABEL: coalesce(new, old), "status": status})


def get_unsampled_claims(
    working: DataFrame, corpus: DataFrame, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Return the ``corpus`` rows whose id is not in ``working``, as pool rows with the working set's schema."""
    return exclude_rows(as_pool_rows(corpus, working, prefix), working, "id")


def as_pool_rows(
    corpus: DataFrame, working: DataFrame, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Label all ``corpus`` rows, assign them to the pool split and conform them to the schema of ``working``."""
    return tag_split(silver_label(corpus, prefix), POOL).to(working.schema.toNullable())


def _count_rows(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(count("*").alias("n_rows"))
