"""Names, defaults and file schemas shared across pipeline stages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

type Key = str | Sequence[str]

LABEL = "is_green_silver"
FLAG_PREFIX = "y02"
SEED = 42
CLASS_SIZE = 25_000
QUEUE_SIZE = 100
VECTOR_WIDTH = 64

TRAIN = "train_silver"
EVAL = "eval_silver"
POOL = "pool_unlabeled"

METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
LOG_COLUMNS = ("logged_at", "run_type", *METRIC_COLUMNS)

_SCORED_CLAIM = {"text": StringType(), "p_green": DoubleType(), "u": DoubleType()}
_ASSESSMENT = {
    "llm_green_suggested": IntegerType(),
    "llm_confidence": StringType(),
    "llm_rationale": StringType(),
}
_HUMAN_CELLS = {"human_label_is_green": StringType(), "human_notes": StringType()}

ASSESSMENT_COLUMNS = tuple(_ASSESSMENT)
HUMAN_COLUMNS = tuple(_HUMAN_CELLS)
QUEUE_COLUMNS = ("doc_id", *_SCORED_CLAIM, *_HUMAN_CELLS)
SHEET_COLUMNS = ("doc_id", *_SCORED_CLAIM, *_ASSESSMENT, *_HUMAN_CELLS)


def _build_schema(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def queue_schema(id_type: DataType | None = None) -> StructType:
    """Return the six-column review queue schema. ``id_type`` defaults to ``LongType``."""
    return _build_schema(
        {"doc_id": id_type or LongType()} | _SCORED_CLAIM | _HUMAN_CELLS
    )


def sheet_schema(id_type: DataType | None = None) -> StructType:
    """Return the nine-column review sheet schema: the queue schema with judge columns before the human review columns."""
    return _build_schema(
        {"doc_id": id_type or LongType()} | _SCORED_CLAIM | _ASSESSMENT | _HUMAN_CELLS
    )


def key_columns(key: Key) -> list[str]:
    """Normalize a single or composite key to a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> DataFrame:
    """Return ``df``, failing fast with ``ValueError`` if any required column is missing."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{description} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
    return df
