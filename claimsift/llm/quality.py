"""Score and filter documents by text quality, with DataFrame functions only.

Two base rules reject texts that are too short or too repetitive. The rest are scored by the likelihood ratio of their
hashed word n-grams between a trusted target corpus and the raw corpus (the features of Xie et al., 2023). Fitting
shuffles hashes, bucket counts and each duplicated text once per task. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    regexp_count,
    rint,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from claimsift.functions.columns import with_optimizer_barrier
from claimsift.llm.columns import (
    WHITE_SPACE,
    column,
    let,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
    extract_words,
)
from claimsift.operators.copies import ROW_DIGEST, with_row_digest
from claimsift.operators.joins import restrict_rows, deduplicate_wide_table
from claimsift.runtime.session import session_settings
from claimsift.runtime.workspace import interim_tables, stored

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Log ratios are stored as integer millionths, so summing them introduces no floating-point rounding error.
_FIXED_POINT_SCALE = 1_000_000
_MAX_BUCKETS = 2**20


@dataclass(frozen=True)
class NgramHashing:
    """Feature hashing for unnormalized word n-grams of order 1 to ``max_order``, with ``2**bits`` buckets per order."""

    max_order: int = 2
    bits: int = 16

    def __post_init__(self) -> None:
        if (
            not 1 <= self.max_order <= self.bits
            or self.max_order << self.bits > _MAX_BUCKETS
        ):
            raise ValueError(
                f"a model needs a bit per order, and has {_MAX_BUCKETS} buckets at most"
            )

    def with_buckets(
        self, words: Column, func: Callable[[list[Column]], Column]
    ) -> Column:
        """Apply ``func`` to a list with one array per order, holding the bucket of the n-gram starting at each word."""

        def bind(orders: list[Column]) -> Column:
            if len(orders) == self.max_order:
                return func(orders)
            # Buckets are already hashed, so a shift to distinguish word positions is the only mixing needed.
            next_order = _zip_with_offset(
                orders[0],
                orders[-1],
                1,
                lambda word, rest: word.bitwiseXOR(shiftright(rest, 1)),
            )
            return let(next_order, lambda buckets: bind([*orders, buckets]))

        unigrams = transform(
            words, lambda word: shiftrightunsigned(F.hash(word), 32 - self.bits)
        )
        return let(unigrams, lambda buckets: bind([buckets]))


@dataclass(frozen=True)
class QualityModel:
    """A fitted n-gram quality model.

    ``log_ratios`` is a single-value DataFrame holding the log likelihood ratio per order and bucket, in millionths.
    """

    hashing: NgramHashing
    log_ratios: DataFrame


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for a text's word count, percentage of repeated words and score.

    The score is the mean log ratio per n-gram. Text resembling the target scores about 0 or more, because the raw
    corpus contains such text too. ``min_score`` is therefore negative, rejecting text clearly unlike the target.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = -0.2


DEFAULT_HASHING = NgramHashing()
DEFAULT_RULES = QualityRules()


def filter_trusted_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the documents that ``labels`` marks as good quality and does not mark as toxic."""
    trusted_labels = labels.where((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return restrict_rows(docs, trusted_labels.select(column(key)), key)


def fit_quality_model(
    target: DataFrame,
    raw: DataFrame,
    hashing: NgramHashing = DEFAULT_HASHING,
    prior: float = 2.0,
    text: str = "text",
) -> QualityModel:
    """Count the n-grams in both corpora and compute the log ratio of the two multinomials per bucket.

    Raw counts are scaled to the target total, and both are smoothed by adding ``prior``. Sparse buckets therefore
    have little effect at any corpus size, and all log ratios are 0 if either corpus has no words. Each raw count is
    reduced by one, so that a document is not penalized for a word that occurs nowhere else.

    Texts are deduplicated within each corpus. Otherwise a good text with many copies outside the target would look
    typical of the raw corpus and be rejected, and all other texts, including low-quality ones, would score higher.
    """
    if not prior > 0:
        raise ValueError(f"the prior must be positive, not {prior}")

    def count_ngrams(docs: DataFrame, count_col: str) -> DataFrame:
        texts, _ = deduplicate_wide_table(
            with_row_digest(docs.select(column(text).alias("text"))), ROW_DIGEST
        )
        orders = hashing.with_buckets(
            extract_words(sanitize_text("text")), lambda buckets: array(*buckets)
        )
        ngrams = texts.select(posexplode(orders)).select(
            "pos", explode("col").alias("bucket")
        )
        feature_id = shiftleft("pos", hashing.bits) + col("bucket")
        return ngrams.groupBy(feature_id.cast("bigint").alias("id")).agg(
            F.count("*").alias(count_col)
        )

    spark = raw.sparkSession
    n_buckets = 2**hashing.bits
    n_features = hashing.max_order * n_buckets
    # Size the aggregation's first-level fast hash map to hold all buckets.
    conf = {
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
            max((n_features - 1).bit_length(), 16)
        )
    }
    with interim_tables(spark) as store, session_settings(spark, conf):
        counts = store(
            spark.range(n_features, numPartitions=1)
            .join(count_ngrams(target, "in_target"), "id", "left")
            .join(count_ngrams(raw, "in_raw"), "id", "left")
            .fillna(0)
        )
        n_target, n_raw = counts.agg(F.sum("in_target"), F.sum("in_raw")).first()
        discounted_raw = greatest(col("in_raw") - 1, lit(0))
        ratio = (
            (col("in_target") + prior) / (discounted_raw * (n_target / n_raw) + prior)
            if n_raw
            else lit(1)
        )
        entry = struct(
            "id",
            rint(log(ratio) * _FIXED_POINT_SCALE).cast("bigint").alias("log_ratio"),
        )
        ratios = counts.agg(sort_array(collect_list(entry))["log_ratio"].alias("all"))
        by_order = [
            F.slice("all", 1 + order * n_buckets, n_buckets)
            for order in range(hashing.max_order)
        ]
        return QualityModel(
            hashing, stored(ratios.select(array(*by_order).alias("log_ratios")))
        )


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = DEFAULT_RULES,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics over each full text, its ``score``, and the ``base_failed`` and ``kept`` flags.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in five-word windows that occur more than once). A null or empty text
    gets all zeros and fails the base rules. Each row is scored on its text alone, so duplicates get identical results.
    Thresholds are inclusive. An empty input stays empty. The added columns overwrite any of the same names.
    """
    temp_col = temp_column_name(docs)
    return with_struct_fields(
        _with_assessment(
            docs, temp_col, sanitize_text(text), model, rules, with_report=True
        ),
        col(temp_col),
    ).drop(temp_col)


def filter_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = DEFAULT_RULES,
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``assess_quality`` would flag as ``kept``, unchanged."""
    temp_col = temp_column_name(docs)
    assessed = _with_assessment(
        docs, temp_col, sanitize_text(text), model, rules, with_report=False
    )
    return (
        assessed.withColumn(temp_col, with_optimizer_barrier(col(temp_col)["kept"]))
        .where(temp_col)
        .drop(temp_col)
    )


def _with_assessment(
    docs: DataFrame,
    output_col: str,
    text: Column,
    model: QualityModel,
    rules: QualityRules,
    with_report: bool,
) -> DataFrame:
    """Add a struct of metrics and flags as ``output_col``. ``with_report`` includes the metrics that no rule uses."""

    def compute_metrics(words: Column, orders: list[Column]) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            *(_report_metrics(text, words) if with_report else ()),
            _count_repeated_words(words, orders).cast("bigint").alias("n_repeat_words"),
            let(col(output_col), partial(_mean_log_ratio, orders)).alias("score"),
        )

    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        passed = ~base_failed & (metrics["score"] >= rules.min_score)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    metrics = let(
        extract_words(text),
        lambda words: model.hashing.with_buckets(
            words, partial(compute_metrics, words)
        ),
    )
    # A scalar subquery ships the model once per task and keeps it out of the plan. Lambdas can only access it through
    # a column. Reference that column just once, so the optimizer inlines it instead of copying the model to every row.
    return docs.withColumn(output_col, model.log_ratios.scalar()).withColumn(
        output_col, let(metrics, apply_rules)
    )


def _report_metrics(text: Column, words: Column) -> list[Column]:
    nonblank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    metrics = {
        "word_chars": F.length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
    }
    return [metric.cast("bigint").alias(name) for name, metric in metrics.items()]


def _mean_log_ratio(orders: list[Column], log_ratios: Column) -> Column:
    def sum_log_ratios(buckets: Column, ratios: Column) -> Column:
        return aggregate(
            buckets,
            lit(0).cast("bigint"),
            lambda acc, bucket: acc + get(ratios, bucket),
        )

    totals = [
        let(log_ratios[order], partial(sum_log_ratios, buckets))
        for order, buckets in enumerate(orders)
    ]
    return sum(totals) / greatest(sum(map(size, orders)), lit(1)) / _FIXED_POINT_SCALE


def _count_repeated_words(words: Column, orders: list[Column]) -> Column:
    """Count the words covered by windows that occur more than once.

    Windows are first matched on the buckets of their first and last n-grams. The few candidates are then verified by
    comparing their words.
    """
    ngram_order = min(len(orders), 2)
    buckets = orders[ngram_order - 1]
    tail_offset = REPEAT_WINDOW - ngram_order
    hashes = _zip_with_offset(
        buckets,
        buckets,
        tail_offset,
        lambda head, tail: shiftleft(head, 16).bitwiseXOR(tail),
    )

    def decode_window(packed_window: Column) -> Column:
        pos = packed_window.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, pos + 1, REPEAT_WINDOW)).alias("words"),
            pos.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(REPEAT_WINDOW))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    def count_repeats(window_hashes: Column) -> Column:
        # Pack the hash into the high bits and the position into the low bits, so a numeric sort groups equal windows.
        packed = transform(
            window_hashes,
            lambda window_hash, pos: shiftleft(window_hash.cast("bigint"), 32) + pos,
        )
        candidates = _find_adjacent_matches(
            packed, lambda left, right: shiftright(left.bitwiseXOR(right), 32) == 0
        )
        decoded = transform(array_distinct(candidates), decode_window)
        confirmed = _find_adjacent_matches(
            decoded, lambda left, right: left["words"] == right["words"]
        )
        has_repeats = size(array_distinct(window_hashes)) < size(window_hashes)
        return when(
            has_repeats, let(sort_array(confirmed["at"]), count_covered_words)
        ).otherwise(0)

    return let(hashes, count_repeats)


def _find_adjacent_matches(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``items`` and return those that satisfy ``predicate`` with an adjacent item, once per matching pair."""

    def pair_if_match(left: Column, right: Column) -> Column:
        return when(predicate(left, right), array(left, right)).otherwise(array())

    return let(
        sort_array(items),
        lambda ordered: flatten(_zip_with_offset(ordered, ordered, 1, pair_if_match)),
    )


def _zip_with_offset(
    left: Column,
    right: Column,
    offset: int,
    combine: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``combine`` to each pair ``left[i]``, ``right[i + offset]``, stopping at the end of ``right``."""
    length = greatest(size(right) - offset, lit(0))
    return zip_with(
        F.slice(left, 1, length), F.slice(right, 1 + offset, length), combine
    )
