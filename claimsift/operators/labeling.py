"""Weak labels derived from classification flags, and reports on their sources and distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    date_format,
    inline,
    lit,
    struct,
    when,
    year,
)

from claimsift.functions.clock import utc_date
from claimsift.functions.columns import quoted
from claimsift.functions.flags import (
    get_flag_columns,
    flag_is_missing,
    flag_value,
    label_from_values,
    active_flag_names,
)
from claimsift.functions.metrics import share
from claimsift.operators.copies import one_per_key
from claimsift.schemas import FLAG_PREFIX, LABEL, Key, key_columns


def select_flags(
    df: DataFrame, prefix: str = FLAG_PREFIX, key: Key = "id"
) -> DataFrame:
    """Select the ``key`` columns and all flag columns. Raises if no column name starts with ``prefix``."""
    return df.select(*key_columns(key), *map(quoted, get_flag_columns(df, prefix)))


def silver_label(
    df: DataFrame, prefix: str = FLAG_PREFIX, out: str = LABEL
) -> DataFrame:
    """Label a row 1 if the sum of its flags is positive, else 0. Null and NaN count as 0, and true as 1."""
    return df.withColumn(
        out,
        label_from_values([flag_value(flag) for flag in get_flag_columns(df, prefix)]),
    )


def filter_class(df: DataFrame, label: str = LABEL, value: int = 1) -> DataFrame:
    """Return the rows whose ``label`` column equals ``value``."""
    return df.where(col(label) == value)


def claim_labels(
    corpus: DataFrame, *extra_columns: Column | str, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Return one row per claim with only ``id``, its silver label and any ``extra_columns``."""
    return one_per_key(
        silver_label(corpus, prefix).select("id", LABEL, *extra_columns), "id"
    )


def filter_class_with_flags(
    corpus: DataFrame, value: int = 1, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Return the rows of one class, with the comma-separated names of their active flags in ``green_flags``."""
    green_flags = array_join(active_flag_names(get_flag_columns(corpus, prefix)), ",")
    return filter_class(silver_label(corpus, prefix), LABEL, value).withColumn(
        "green_flags", green_flags
    )


def flag_report(corpus: DataFrame, prefix: str = FLAG_PREFIX) -> DataFrame:
    """For each flag, count the rows where it is positive, negative or missing, or where dropping it changes the label."""
    flags = get_flag_columns(corpus, prefix)
    cleaned = corpus.select(
        *(flag_value(flag).alias(f"value{index}") for index, flag in enumerate(flags)),
        *(
            flag_is_missing(flag).alias(f"missing{index}")
            for index, flag in enumerate(flags)
        ),
    )
    # Many rows share the same flag pattern, so evaluate each pattern once and weight it by its row count.
    pattern_counts = cleaned.groupBy(*cleaned.columns).count()
    values = [col(f"value{index}") for index in range(len(flags))]
    flag_structs = [
        struct(
            lit(flag).alias("flag"),
            values[index].alias("value"),
            col(f"missing{index}").alias("missing"),
            label_from_values(values[:index] + values[index + 1 :]).alias(
                "label_without"
            ),
        )
        for index, flag in enumerate(flags)
    ]
    conditions = {
        "n_set": col("value") > 0,
        "n_negative": col("value") < 0,
        "n_missing": col("missing"),
        "n_decisive": col("label_without") != col(LABEL),
    }
    unpivoted = pattern_counts.select(
        "count", label_from_values(values).alias(LABEL), inline(array(*flag_structs))
    )
    all_flags = corpus.sparkSession.tvf.explode(lit(flags)).toDF("flag")
    return (
        unpivoted.unionByName(all_flags, allowMissingColumns=True)
        .groupBy("flag")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def applicant_class_counts(corpus: DataFrame, prefix: str = FLAG_PREFIX) -> DataFrame:
    """Count claims and green claims per applicant and UTC year, with each group's share of that year's green claims."""
    claims = claim_labels(
        corpus,
        "applicant_id",
        year(utc_date("published_at")).alias("pub_year"),
        prefix=prefix,
    )
    applicant_counts = claims.groupBy("applicant_id", "pub_year").agg(
        count("*").alias("n_claims"), F.sum(LABEL).alias("n_green")
    )
    # Safe to broadcast: one row per calendar year, regardless of corpus size.
    yearly_totals = applicant_counts.groupBy(col("pub_year").alias("year")).agg(
        F.sum("n_green").alias("green_in_year")
    )
    return applicant_counts.join(
        broadcast(yearly_totals), col("pub_year").eqNullSafe(col("year"))
    ).select(
        *applicant_counts.columns,
        share(col("n_green"), col("n_claims")).alias("green_share"),
        share(col("n_green"), col("green_in_year")).alias("share_of_year"),
    )


def monthly_class_counts(corpus: DataFrame, prefix: str = FLAG_PREFIX) -> DataFrame:
    """Count rows per source split, UTC publication month and label. Supports batch and streaming DataFrames."""
    month = coalesce(
        date_format(utc_date("published_at"), "yyyy-MM"), lit("unknown")
    ).alias("pub_month")
    return (
        silver_label(corpus, prefix)
        .groupBy("source_split", month, LABEL)
        .agg(count("*").alias("n_rows"))
    )
