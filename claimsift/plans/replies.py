"""Jobs that process batches of recorded judge replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimsift.operators.assessments import (
    fallback_on_error,
    is_valid,
    parse_assessments,
    strongest_assessments,
)
from claimsift.operators.copies import one_per_key
from claimsift.runtime.locations import PathLike
from claimsift.sources.tables import write_table
from claimsift.sources.versioned import KeyedTable


def run_validate_replies(replies: DataFrame, output: PathLike) -> DataFrame:
    """Deduplicate replies by ``reply_id``, validate them and write the results.

    Invalid replies go to the ``quarantined=true`` partition with their ``status``, ``raw_response`` and ``error``.
    """
    parsed = parse_assessments(one_per_key(replies, "reply_id"))
    quarantine_cols = {
        "raw_response": when(~is_valid(), col("raw_response")),
        "quarantined": ~is_valid(),
    }
    return write_table(parsed.withColumns(quarantine_cols), output, ["quarantined"])


def get_assessment_table(spark: SparkSession, path: PathLike) -> KeyedTable:
    """Return the table holding one assessment per claim. A failure never overwrites a valid assessment."""
    return KeyedTable(spark, path, strongest_assessments)


def upsert_replies(table: KeyedTable, replies: DataFrame) -> None:
    """Upsert a batch of replies into an assessment table. This operation is idempotent."""
    table.merge(
        fallback_on_error(parse_assessments(replies)).drop("raw_response", "error")
    )
