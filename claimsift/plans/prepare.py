"""Stage 1: build a labelled, balanced and split working set from the raw corpus, and keep it up to date."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if

from claimsift.operators.copies import ROW_DIGEST, with_row_digest
from claimsift.operators.joins import attach_narrow_results
from claimsift.operators.labeling import silver_label
from claimsift.operators.sampling import EVAL_SHARE_OF_REST, TRAIN_SHARE, balanced_split
from claimsift.operators.working_set import (
    as_pool_rows,
    build_count_reports,
    filter_split,
    select_model_inputs,
    preview,
    relabel,
    get_unsampled_claims,
)
from claimsift.runtime.locations import PathLike
from claimsift.runtime.workspace import observe_aggregates, stored
from claimsift.schemas import (
    CLASS_SIZE,
    FLAG_PREFIX,
    LABEL,
    SEED,
    TRAIN,
    require_columns,
)
from claimsift.sources.bucketed import BucketedTable
from claimsift.sources.tables import source_file
from claimsift.sources.working_set import (
    add_to_working_set,
    read_working_set,
    revise_working_set,
    write_working_set,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PrepareSettings:
    """Sampling and split settings for the working set.

    If ``class_size`` is unset, 25,000 rows are sampled per class, capped at the size of the smaller class. If it is
    set, the job fails when a class is too small. Rows with the same ``key`` must be exact duplicates. Use an empty
    ``key`` for a corpus without a unique id; rows are then identified by all their values.
    """

    flag_prefix: str = FLAG_PREFIX
    class_size: int | None = None
    seed: int = SEED
    key: tuple[str, ...] = ("id",)
    train_share: float = TRAIN_SHARE
    eval_share_of_rest: float = EVAL_SHARE_OF_REST


DEFAULT_PREPARE_SETTINGS = PrepareSettings()


def prepare_dataset(
    corpus: DataFrame, settings: PrepareSettings = DEFAULT_PREPARE_SETTINGS
) -> DataFrame:
    """Label the corpus, sample the same number of rows from each class and split them. All columns are kept."""
    labelled = silver_label(
        require_columns(corpus, ["id", "text", *settings.key], "the corpus"),
        settings.flag_prefix,
    )
    keyed, key = (
        (labelled, settings.key)
        if settings.key
        else (with_row_digest(labelled), ROW_DIGEST)
    )
    use_default_size = settings.class_size is None
    n_per_class = CLASS_SIZE if use_default_size else settings.class_size
    fractions = settings.train_share, settings.eval_share_of_rest
    return balanced_split(
        keyed, key, n_per_class, *fractions, settings.seed, shrink=use_default_size
    ).drop(*ROW_DIGEST)


def run_prepare(
    corpus: DataFrame,
    output: PathLike,
    settings: PrepareSettings = DEFAULT_PREPARE_SETTINGS,
) -> DataFrame:
    """Prepare and save the working set, log its counts and five training rows, and return the saved table."""
    working = write_working_set(prepare_dataset(corpus, settings), output)
    counts = (
        build_count_reports(working)
        .toPandas()
        .convert_dtypes()
        .sort_values(["report", "line_no"])
    )
    train_preview = preview(
        select_model_inputs(filter_split(working, TRAIN)), ["id"]
    ).toPandas()
    log.info("Saved the working set to %s:\n%s", output, counts.to_string(index=False))
    log.info(
        "Five training rows:\n%s", train_preview.to_string(index=False, max_colwidth=80)
    )
    return working


def run_relabel(
    spark: SparkSession,
    path: PathLike,
    corpus: DataFrame,
    flag_prefix: str = FLAG_PREFIX,
) -> DataFrame:
    """Update the labels of a saved working set from a new corpus release.

    Labels are compared without reading the text column, and only files containing a changed label are rewritten.
    Returns ``id``, ``split``, ``old_label``, the label and ``status`` for each working set row.
    """
    labels = read_working_set(spark, path).select(
        "id", "split", LABEL, source_file().alias("file")
    )
    is_changed = col("status") == "changed"
    observed, get_changed_count = observe_aggregates(
        relabel(labels, corpus, flag_prefix), count_if(is_changed)
    )
    relabelled = stored(observed)
    changed = relabelled.where(is_changed)

    def with_new_labels(df: DataFrame) -> DataFrame:
        new_labels = changed.select("id", col(LABEL).alias("_new_label")).distinct()
        joined = attach_narrow_results(df, new_labels, "id", *get_changed_count())
        return joined.withColumn(LABEL, coalesce("_new_label", LABEL))

    revise_working_set(path, changed.select("file"), with_new_labels)
    return relabelled.select("id", "split", "old_label", LABEL, "status")


def run_extend_pool(
    spark: SparkSession,
    path: PathLike,
    corpus: DataFrame | BucketedTable,
    flag_prefix: str = FLAG_PREFIX,
) -> DataFrame:
    """Append the ``corpus`` claims missing from a saved working set to its pool, and return the added rows.

    A corpus bucketed by id is never shuffled, regardless of the working set's size.
    """
    working = read_working_set(spark, path)
    if isinstance(corpus, BucketedTable):
        return add_to_working_set(
            as_pool_rows(corpus.excluding(working).rows(), working, flag_prefix), path
        )
    return add_to_working_set(get_unsampled_claims(working, corpus, flag_prefix), path)
