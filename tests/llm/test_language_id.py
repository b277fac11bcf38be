"""These tests use synthetic languages generated from random syllables."""

import math
import random
from collections import Counter
from dataclasses import replace
from functools import reduce
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from claimsift.llm import language_id
from claimsift.llm.language_id import (
    fit_language_model,
    identify_language,
    make_codewords,
)
from claimsift.llm.queries import language_predictions
from claimsift.sources.tables import read_table
from tests.helpers import assert_same_rows, executed_plan, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

FIELDS = "doc_id long, text string, lang string"
SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstжш" for vowel in "aeiouя"]
LANGUAGES = {f"l{n:02d}": random.Random(n).sample(SYLLABLES, 12) for n in range(12)}


def labelled(spark, first_id, n_rows, langs=tuple(LANGUAGES)):
    ids = range(first_id, first_id + n_rows)
    rows = [
        (
            n,
            generate_text(n, 40, LANGUAGES[langs[n % len(langs)]]),
            langs[n % len(langs)],
        )
        for n in ids
    ]
    return spark.createDataFrame(rows, FIELDS)


def accuracy(predictions):
    return predictions.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[
        0
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark, 0, 600), rows_per_language=20)


def test_language_predictions(spark, sample_tables, tmp_path):
    docs = read_table(spark, sample_tables, "documents")
    predictions = language_predictions(spark, sample_tables)
    assert accuracy(predictions.where("held_out").join(docs, "doc_id")) > 0.97
    assert "Exchange" not in executed_plan(predictions)
    masked_docs = docs.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 4 = 2, 'hidden', lang)")
    )
    masked_docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(language_predictions(spark, str(tmp_path))) == collect_sorted(
        predictions
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 50, 256])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(n_languages):
    codewords = make_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert distances.min() >= 0.25 * codewords.shape[1]
    assert (abs(codewords.sum(axis=0)) < n_languages).all()


def test_held_out_accuracy_is_robust_to_flipped_classifiers(spark, model):
    held_out = labelled(spark, 1_000, 240)
    flipped = model.weights * np.where(np.arange(model.weights.shape[1]) < 3, -1, 1)
    assert accuracy(identify_language(held_out, model)) > 0.98
    assert accuracy(identify_language(held_out, replace(model, weights=flipped))) > 0.95


def test_flags_mixed_and_short_texts_as_ambiguous_and_scores_full_text(spark, model):
    first, second = (generate_text(1, 300, LANGUAGES[lang]) for lang in ("l00", "l01"))
    texts = [first, f"{first} {second}", "q", f"{first} {second * 200}"]
    monolingual, mixed, short, long = sorted(
        identify_language(documents(spark, texts), model).collect()
    )
    assert [row.ambiguous for row in (monolingual, mixed, short, long)] == [
        False,
        True,
        True,
        False,
    ]
    assert {mixed.lang_pred, mixed.runner_up} == {"l00", "l01"}
    assert (monolingual.lang_pred, long.lang_pred) == ("l00", "l01")
    assert monolingual.score > mixed.score > short.score > 0


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "12 + 3!", "a"]), "score", "lang_pred"
    )
    rows = identify_language(docs, model).collect()
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in LANGUAGES and 0 < row.score <= 1)
            if has_letter
            else row.lang_pred == "und"
        )
    assert len({(row.lang_pred, row.score) for row in rows if row.text == "a"}) == 1
    assert identify_language(documents(spark, []), model).collect() == []


def test_too_few_or_too_many_languages(spark, monkeypatch):
    invalid_rows = [(1, "text", None), (2, None, "aa"), (3, "42", "bb")]
    docs = documents(spark, ["text"])
    for rows, expected in [
        ([], "und"),
        (invalid_rows, "und"),
        ([*invalid_rows, (None, "word", "cc")], "cc"),
    ]:
        fitted_model = fit_language_model(spark.createDataFrame(rows, FIELDS))
        assert identify_language(docs, fitted_model).first().lang_pred == expected
    tied_model = fit_language_model(
        spark.createDataFrame([(None, "text", "bb"), (None, "text", "aa")] * 50, FIELDS)
    )
    assert identify_language(docs, tied_model).first()[2:] == ("aa", 0.5, "bb", True)
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 5)
    with pytest.raises(ValueError, match="more than 5 languages"):
        fit_language_model(labelled(spark, 0, 12))


def test_training_sample_is_capped_at_exactly_rows_per_language(spark, monkeypatch):
    count_ngrams = language_id._ngram_counts
    sample_sizes = []

    def spy_ngram_counts(sample, n_languages):
        sample_sizes.extend(collect_sorted(sample.groupBy("language").count()))
        return count_ngrams(sample, n_languages)

    monkeypatch.setattr(language_id, "_ngram_counts", spy_ngram_counts)
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id", "'some text' AS text", "if(id < 1499, 'aa', 'bb') AS lang"
    )
    fit_language_model(docs.union(docs), rows_per_language=1_500)
    assert sample_sizes == [(0, 1_499), (1, 1_500)]


def test_predictions_match_single_machine_reference(spark):
    def hash_ngrams(text):
        counts, padded = Counter(), f" {text} "
        for start, length in product(range(len(padded)), (1, 2, 3)):
            if len(ngram := padded[start : start + length]) == length:
                counts[
                    reduce(
                        lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32,
                        ngram,
                        0,
                    )
                    >> 16
                ] += 1
        return counts

    def fit_classifier(signs):
        def mean_freq(bucket, label):
            return fmean(
                tf[bucket] / tf.total()
                for tf, sign in zip(lang_counts, signs, strict=True)
                if sign == label
            )

        eps = 0.01 / 2**16
        log_odds = {
            b: math.log((mean_freq(b, 1) + eps) / (mean_freq(b, -1) + eps))
            for b in sum(lang_counts, Counter())
        }
        high, low = (
            sum(mean_freq(b, label) * value for b, value in log_odds.items())
            for label in (1, -1)
        )
        return {
            b: (2 * value - high - low) / (high - low) for b, value in log_odds.items()
        }

    def compute_margins(text):
        tf = hash_ngrams(text)
        return np.array(
            [sum(n * clf.get(b, 0) for b, n in tf.items()) for clf in classifiers]
        ) / (tf.total() + 30)

    langs = ("l00", "l01", "l02")
    codewords = make_codewords(3)
    training = labelled(spark, 0, 30, langs)
    held_out = labelled(spark, 100, 24)
    corpora = [
        [row.text for row in training.collect() if row.lang == lang] for lang in langs
    ]
    lang_counts = [sum(map(hash_ngrams, texts), Counter()) for texts in corpora]
    classifiers = [fit_classifier(signs) for signs in codewords.T]
    hits = 1 + np.array(
        [
            sum(compute_margins(text) * code > 0 for text in texts)
            for texts, code in zip(corpora, codewords, strict=True)
        ]
    )
    expected = []
    for doc_id, text, _ in held_out.collect():
        losses = (np.exp(-compute_margins(text) * codewords) * hits).sum(
            axis=1
        ) / hits.sum(axis=1)
        best, second, _ = np.argsort(losses)
        score = float(1 / np.exp(5 * (losses[best] - losses)).sum())
        expected.append(
            (
                doc_id,
                langs[best],
                score,
                langs[second],
                losses[best] > 0.7 * losses[second],
            )
        )
    predictions = identify_language(held_out, fit_language_model(training)).drop(
        "text", "lang"
    )
    assert_same_rows(predictions.collect(), expected, tolerance=1e-9)
