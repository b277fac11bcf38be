"""Find and remove documents whose texts are identical after whitespace normalization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from claimsift.functions.columns import with_optimizer_barrier
from claimsift.llm.columns import WHITE_SPACE, sanitize_text
from claimsift.llm.digest_runs import (
    ENTRIES_PER_NODE,
    FAN_IN,
    find_duplicate_fingerprints,
)
from claimsift.llm.survivors import (
    ROW_KEY_COLUMNS,
    build_row_key,
    apply_dedup_decisions,
)
from claimsift.operators.joins import attach_results, restrict_rows
from claimsift.runtime.workspace import interim_tables, stored

# Matches any run of whitespace other than a single space.
_IRREGULAR_SPACE = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"


@dataclass(frozen=True)
class DedupSettings:
    """Settings for the merge tree and the optional hash collision check.

    Texts are considered equal if their SHA-256 digest, length and XXH64 hash match. ``compare_texts`` rereads the
    texts of all duplicates and fails the job if any group contains different texts.
    """

    fan_in: int = FAN_IN
    entries_per_node: int = ENTRIES_PER_NODE
    compare_texts: bool = True


DEFAULT_DEDUP = DedupSettings()


def find_exact_duplicates(
    docs: DataFrame,
    settings: DedupSettings = DEFAULT_DEDUP,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id`` (the integer key), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Full texts are compared after collapsing each run of whitespace to one space. Null is treated as empty, and empty
    texts are duplicates of each other. The smallest id in each group is kept; repeated rows each count towards
    ``group_size`` and get the same decision. Rows with a null id are not grouped and are kept with a null ``keep_id``.
    Empty input produces no rows, and other columns are ignored.
    """
    return _compute_dedup_decisions(docs, settings, key, text).drop("handle")


def drop_exact_duplicates(
    docs: DataFrame,
    settings: DedupSettings = DEFAULT_DEDUP,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, unchanged. Repeated rows with an id are kept only once."""
    return apply_dedup_decisions(
        docs,
        _compute_dedup_decisions(docs, settings, key, text).where(
            col("group_size") > 1
        ),
        key,
        text,
    )


def _compute_dedup_decisions(
    docs: DataFrame, settings: DedupSettings, key: str, text: str
) -> DataFrame:
    rows = docs.select(
        *build_row_key(docs, key, text), sanitize_text(text).alias("text")
    )
    has_id = isnotnull("doc_id")
    with interim_tables(docs.sparkSession) as materialize:
        fingerprints = materialize(_with_fingerprints(rows).drop("text"))
        groups = find_duplicate_fingerprints(
            fingerprints.where(has_id), settings.fan_in, settings.entries_per_node
        )
        keep_id = when(has_id, coalesce("keep_id", "doc_id"))
        decisions = stored(
            attach_results(fingerprints, groups, "fingerprint").select(
                *ROW_KEY_COLUMNS,
                keep_id.alias("keep_id"),
                coalesce(when(has_id, col("group_size")), lit(1)).alias("group_size"),
                col("doc_id").eqNullSafe(keep_id).alias("kept"),
                lower(F.hex(substring("fingerprint", 1, 32))).alias("text_sha256"),
            )
        )
    if settings.compare_texts:
        _require_equal_texts(
            restrict_rows(rows, decisions.where(col("group_size") > 1), "doc_id")
        )
    return decisions


def _with_fingerprints(rows: DataFrame) -> DataFrame:
    normalized = rows.withColumn(
        "text", with_optimizer_barrier(regexp_replace("text", _IRREGULAR_SPACE, " "))
    )
    return normalized.withColumn("fingerprint", _fingerprint(col("text")))


def _fingerprint(text: Column) -> Column:
    checksum_parts = [
        lpad(F.hex(value), 16, "0") for value in (octet_length(text), xxhash64(text))
    ]
    return unhex(concat(sha2(text, 256), *checksum_parts))


def _require_equal_texts(duplicates: DataFrame) -> None:
    """Raise on a fingerprint collision. Map-side deduplication means each task shuffles a distinct text only once."""
    text_counts = (
        _with_fingerprints(duplicates)
        .select("fingerprint", "text")
        .distinct()
        .groupBy("fingerprint")
        .count()
    )
    if text_counts.where(col("count") > 1).count():
        raise RuntimeError(
            "different texts have the same digest, length and hash, so they cannot be told apart"
        )
