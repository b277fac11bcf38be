"""Language identification with error-correcting output codes.

Each language is assigned a codeword of +1/-1 bits. For each bit, a linear classifier on hashed character n-grams
separates the positive languages from the negative ones. A text is assigned to the codeword that minimises the loss on
its margins, with each bit weighted by its reliability for that language (Escalera et al., 2008). Codewords differ in
about half of their bits, so decoding tolerates a few classifier errors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, isnotnull, lit, struct, when

from claimsift.functions.draws import random_bits
from claimsift.llm.chunks import code_points, map_chunks, python_values
from claimsift.llm.columns import column, sanitize_text, with_struct_fields
from claimsift.operators.ordering import top_k
from claimsift.runtime.workspace import interim_tables
from claimsift.schemas import SEED

UNDETERMINED = "und"
MAX_LANGUAGES = 256
ROWS_PER_LANGUAGE = 5_000
MAX_ORDER = 3
BUCKET_BITS = 16

# A prediction is ambiguous if the ratio of the best loss to the second-best loss exceeds this threshold.
AMBIGUOUS_FROM = 0.7

_SMOOTHING = 0.01
# Margins are averaged over a text's n-grams plus this many neutral ones, to avoid overconfidence on very short texts.
_NEUTRAL_NGRAMS = 30
_SHARPNESS = 5.0
_MAX_MARGIN = 50.0
_MOST_LANGUAGES_FOR_ALL_SPLITS = 6


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model. Each array has a column per bit; ``weights`` has a row per bucket, the others per language."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted exponential loss of every language's codeword for each row of margins."""
        by_language = zip(self.codewords, self.reliability, strict=True)
        return np.column_stack(
            [
                (np.exp(-margins * signs) * bit_weights).sum(axis=1)
                for signs, bit_weights in by_language
            ]
        )


def fit_language_model(
    labelled_df: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    seed: int = SEED,
) -> LanguageModel:
    """Fit a model on full texts in up to 256 languages, downsampling larger ones to exactly ``rows_per_language``.

    Rows with a null language or no letters are skipped, and duplicate rows count once. ``key`` is only used for
    sampling. If no rows remain, the model has no languages. Only counts per language and bucket are collected to the
    driver, never texts.
    """
    rows = labelled_df.select(
        column(key).alias("key"),
        column(lang).cast("string").alias("lang"),
        sanitize_text(text).alias("text"),
    ).where(isnotnull("lang") & _has_letter(col("text")))
    rows = rows.withColumn(
        "ticket", random_bits(seed, "language sample", "key", "text")
    )
    with interim_tables(labelled_df.sparkSession) as store:
        sampling_keys = store(rows.select("lang", "ticket").distinct())
        selected_keys = top_k(
            sampling_keys, ["lang"], ["ticket"], rows_per_language, "rank"
        )
        cutoffs = dict(
            sorted(
                selected_keys.groupBy("lang")
                .agg(F.max("ticket"))
                .take(MAX_LANGUAGES + 1)
            )
        )
        if len(cutoffs) > MAX_LANGUAGES:
            raise ValueError(
                f"the column {lang} names more than {MAX_LANGUAGES} languages"
            )
        languages = tuple(cutoffs)
        codewords = make_codewords(len(languages), seed)
        if len(languages) < 2:
            return LanguageModel(
                languages, codewords, np.zeros((2**BUCKET_BITS, 0)), codewords
            )

        sample = store(_sample_training_rows(rows, cutoffs))
        weights = _fit_bit_weights(_ngram_counts(sample, len(languages)), codewords)
        return LanguageModel(
            languages,
            codewords,
            weights,
            _compute_reliability(sample, codewords, weights),
        )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    ambiguity_threshold: float = AMBIGUOUS_FROM,
) -> DataFrame:
    """Add ``lang_pred``, a ``score`` from 0 to 1, the ``runner_up`` language and an ``ambiguous`` flag.

    Predictions depend only on the full text, so duplicate rows get the same result and no shuffle is needed. Ties go
    to the language that sorts first. Null texts and texts with no letters are labelled ``und``, scored 0 and flagged
    ambiguous, as is every text if the model has no languages. Empty input produces empty output. Existing columns with
    these four names are overwritten.
    """
    undetermined = struct(
        lit(UNDETERMINED).alias("lang_pred"),
        lit(0.0).alias("score"),
        lit(None).cast("string").alias("runner_up"),
        lit(True).alias("ambiguous"),
    )
    if not model.languages:
        return with_struct_fields(docs, undetermined)
    result_type = "struct<lang_pred: string, score: double, runner_up: string, ambiguous: boolean>"
    prediction = map_chunks(
        sanitize_text(text),
        result_type,
        lambda: _build_decoder(model, ambiguity_threshold),
    )
    return with_struct_fields(
        docs, when(_has_letter(sanitize_text(text)), prediction).otherwise(undetermined)
    )


def make_codewords(n_languages: int, seed: int = SEED) -> np.ndarray:
    """Build the +1/-1 code matrix: an exhaustive code for a few languages, otherwise random balanced splits."""
    if n_languages < 2:
        return np.ones((n_languages, 0))
    if n_languages <= _MOST_LANGUAGES_FOR_ALL_SPLITS:
        return np.array(
            [
                (1, *signs)
                for signs in product((-1, 1), repeat=n_languages - 1)
                if -1 in signs
            ],
            float,
        ).T
    rng = np.random.default_rng(seed)
    balanced = np.tile(
        np.resize([1.0, -1.0], (n_languages, 1)), math.ceil(10 * math.log2(n_languages))
    )
    # Pick the random candidate with the largest minimum Hamming distance between codewords.
    return min(
        (rng.permuted(balanced, axis=0) for _ in range(200)),
        key=lambda code: np.triu(code @ code.T, 1).max(),
    )


class _NgramHasher:
    """Hashes character 1- to 3-grams after lowercasing the text and collapsing each run of non-letters to a space."""

    def __init__(self) -> None:
        is_letter = np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
        self._letters = np.where(is_letter, np.arange(0x110000), ord(" ")).astype(
            np.uint32
        )

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hash buckets of a text's n-grams and their counts."""
        codes = self._letters.take(code_points(f" {text.lower()} "))
        is_space = codes == ord(" ")
        codes = codes[np.append(True, ~(is_space[1:] & is_space[:-1]))]
        hashes = np.zeros(len(codes) + 1, np.uint32)
        buckets = []
        for order in range(MAX_ORDER):
            hashes = (hashes[:-1] + codes[order:]) * np.uint32(0x9E3779B1)
            buckets.append(hashes >> np.uint32(32 - BUCKET_BITS))
        return np.unique(np.concatenate(buckets), return_counts=True)

    def margins(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute the margin of each bit's classifier for each text."""
        margins = np.zeros((len(texts), weights.shape[1]))
        for row, text in enumerate(python_values(texts)):
            buckets, counts = self.counts(text)
            margins[row] = (
                counts.astype(float)
                @ weights.take(buckets, axis=0)
                / (counts.sum() + _NEUTRAL_NGRAMS)
            )
        return margins


def _sample_training_rows(rows: DataFrame, cutoffs: dict[str, int]) -> DataFrame:
    """Return the ``language`` index and ``text`` of distinct rows whose ``ticket`` is at most their language's cutoff."""
    language_idx = (array_position(lit(list(cutoffs)), col("lang")) - 1).cast("int")
    sampled_df = rows.where(
        col("ticket") <= get(lit(list(cutoffs.values())), language_idx)
    )
    return (
        sampled_df.groupBy(language_idx.alias("language"), "ticket")
        .agg(F.min("text").alias("text"))
        .drop("ticket")
    )


def _sum_by_language(
    sample: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, _NgramHasher, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum per-partition count matrices with one row per language. ``accumulate`` adds each batch's counts in place."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = _NgramHasher()
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            accumulate(totals, hasher, batch)
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    cells = (
        sample.mapInArrow(aggregate_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        cells["cell"].to_numpy(), cells["n"].to_numpy(), math.prod(shape)
    ).reshape(shape)


def _ngram_counts(sample: DataFrame, n_languages: int) -> np.ndarray:
    def add_ngram_counts(
        totals: np.ndarray, hasher: _NgramHasher, batch: pa.RecordBatch
    ) -> None:
        for language, text in zip(
            python_values(batch["language"]), python_values(batch["text"]), strict=True
        ):
            buckets, counts = hasher.counts(text)
            totals[language, buckets] += counts

    return _sum_by_language(sample, (n_languages, 2**BUCKET_BITS), add_ngram_counts)


def _fit_bit_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit a naive Bayes classifier per bit, shifted and scaled so its two classes have mean margins of +1 and -1."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pos_probs, neg_probs = (
        frequencies.T @ (mask / mask.sum(axis=0))
        for mask in (codewords > 0, codewords < 0)
    )
    smoothing = _SMOOTHING / counts.shape[1]
    log_odds = np.log((pos_probs + smoothing) / (neg_probs + smoothing))
    pos_mean = (pos_probs * log_odds).sum(axis=0)
    neg_mean = (neg_probs * log_odds).sum(axis=0)
    scaled = (2 * log_odds - pos_mean - neg_mean) / np.maximum(
        pos_mean - neg_mean, 1e-9
    )
    # N-grams unseen in training carry no signal, so give them zero weight.
    return np.where(counts.any(axis=0)[:, None], scaled, 0.0)


def _compute_reliability(
    sample: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each classifier's training accuracy per language, normalised so each language's row sums to one."""

    def add_correct_counts(
        totals: np.ndarray, hasher: _NgramHasher, batch: pa.RecordBatch
    ) -> None:
        languages = batch["language"].to_numpy()
        np.add.at(
            totals,
            languages,
            hasher.margins(batch["text"], weights) * codewords[languages] > 0,
        )

    correct_counts = 1 + _sum_by_language(sample, codewords.shape, add_correct_counts)
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _build_decoder(
    model: LanguageModel, ambiguity_threshold: float
) -> Callable[[pa.Array], pa.Array]:
    hasher = _NgramHasher()
    labels = pa.array([*model.languages, None], pa.string())

    def decode(texts: pa.Array) -> pa.Array:
        margins = np.clip(
            hasher.margins(texts, model.weights), -_MAX_MARGIN, _MAX_MARGIN
        )
        # Append a column of infinite losses as a placeholder runner-up for single-language models.
        losses = np.column_stack([model.losses(margins), np.full(len(texts), np.inf)])
        ranking = np.argsort(losses, axis=1, kind="stable")[:, :2]
        best_loss, second_loss = np.take_along_axis(losses, ranking, axis=1).T
        score = 1 / np.exp(_SHARPNESS * (best_loss[:, None] - losses)).sum(axis=1)
        fields = [
            labels.take(ranking[:, 0]),
            score,
            labels.take(ranking[:, 1]),
            best_loss > ambiguity_threshold * second_loss,
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "runner_up", "ambiguous"]
        )

    return decode


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
