"""Store fitted classifiers in a table of ``model_id``, ``intercept`` and ``weights``. Higher ids are newer."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from claimsift.functions.vectors import vector_literal
from claimsift.models.linear import LinearModel
from claimsift.runtime.locations import PathLike
from claimsift.sources.tables import read_or_empty


def save_model(spark: SparkSession, model: LinearModel, path: PathLike) -> int:
    """Append a model to the table at ``path`` as the latest version and return its id."""
    model_df = spark.range(1, numPartitions=1).select(
        col("id").alias("model_id"),
        lit(float(model.intercept)).alias("intercept"),
        vector_literal(model.weights).alias("weights"),
    )
    model_id = (
        read_or_empty(spark, path, model_df.schema).agg(F.max("model_id")).first()[0]
        or 0
    ) + 1
    model_df.withColumn("model_id", lit(model_id).cast("bigint")).write.mode(
        "append"
    ).parquet(str(path))
    return model_id


def load_latest_model(models: DataFrame) -> LinearModel:
    """Return the model with the highest id. Raises ``ValueError`` if the table is empty."""
    row = models.orderBy(desc("model_id")).first()
    if row is None:
        raise ValueError("there is no saved model")
    return _row_to_model(row)


def iter_models(models: DataFrame) -> Iterator[tuple[int, LinearModel]]:
    """Iterate over all ``(model_id, model)`` pairs."""
    return ((row["model_id"], _row_to_model(row)) for row in models.toLocalIterator())


def _row_to_model(row: Row) -> LinearModel:
    return LinearModel(row["intercept"], tuple(row["weights"]))
