"""Compare models fitted on Spark with an independent Newton solver for the same objective."""

import logging
from collections import namedtuple

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from claimsift.models.linear import LinearModel
from claimsift.operators import model_selection
from claimsift.operators.classifier import (
    MissingClassError,
    fit_classifier,
    predict_label,
)
from claimsift.operators.embedding import build_vector_examples
from claimsift.plans import active_learning
from claimsift.plans.triage import TriageSettings, run_triage
from claimsift.queries import training
from claimsift.queries.shared_sql import CLAIMS, GREEN_FLAGS, VALID_VECTORS
from claimsift.queries.vectors import compare_saved_models
from claimsift.queries.vectors_sql import COMPARE_SAVED_MODELS
from claimsift.schemas import EVAL, LABEL, POOL, QUEUE_COLUMNS, TRAIN
from claimsift.sources.model_store import load_latest_model, save_model
from claimsift.sources.tables import read_table, table_path
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_files,
    hashed_vector,
    newton_fit,
    predict_probabilities,
    quality,
    collect_sorted,
    sql_rows,
)

Example = namedtuple("Example", "id label vector text")


def load_stored_examples(tables, split):
    statement = f"SELECT id, is_green_silver, embedding, text FROM working_claims JOIN {VALID_VECTORS} USING (id)"
    return [
        Example(*row)
        for row in sql_rows(tables, f"{statement} WHERE split = '{split}'")
    ]


def load_hashed_examples(tables, split):
    rows = sql_rows(
        tables,
        f"SELECT id, is_green_silver, text FROM working_claims WHERE split = '{split}'",
    )
    return [
        Example(claim_id, label, hashed_vector(text), text)
        for claim_id, label, text in rows
    ]


def distinct(examples):
    return list({example.id: example for example in examples}.values())


def fit(examples, c=1.0):
    return newton_fit([e.vector for e in examples], [e.label for e in examples], c)


def score_examples(weights, examples):
    """Return (example, probability, uncertainty) tuples, sorted by descending uncertainty."""
    p_green = (
        predict_probabilities(weights, [e.vector for e in examples]).tolist()
        if examples
        else []
    )
    rows = [
        (example, p, 1 - 2 * abs(p - 0.5))
        for example, p in zip(examples, p_green, strict=True)
    ]
    return sorted(rows, key=lambda row: (-row[2], row[0].id))


def evaluate_model(weights, examples):
    return quality(
        [e.label for e in examples],
        predict_probabilities(weights, [e.vector for e in examples]),
    )


@pytest.fixture
def examples(spark, awkward_tables):
    return build_vector_examples(
        *(
            read_table(spark, awkward_tables, name)
            for name in ("working_claims", "claim_vectors")
        )
    )


def test_fit_baseline_weights(spark, tables):
    train = load_stored_examples(tables, TRAIN)
    expected = [(term, weight, len(train)) for term, weight in enumerate(fit(train))]
    assert_same_rows(
        training.fit_baseline_weights(spark, tables).collect(), expected, tolerance=1e-4
    )


def test_evaluate_and_log_baseline(spark, tables):
    _, *metrics = evaluate_model(
        fit(load_stored_examples(tables, TRAIN)), load_stored_examples(tables, EVAL)
    )
    record = (
        "2026-01-01 00:00:00",
        "baseline",
        *(round(float(metric), 4) for metric in metrics),
    )
    expected = [*sql_rows(tables, "SELECT * FROM evaluation_log"), record]
    assert_same_rows(
        training.evaluate_and_log_baseline(spark, tables).collect(), expected
    )


def test_train_and_triage(spark, tables):
    queue = score_examples(
        fit(load_hashed_examples(tables, TRAIN)), load_hashed_examples(tables, POOL)
    )[:100]
    expected = [(example.id, example.text, p, u, "", "") for example, p, u in queue]
    assert_same_rows(
        training.train_and_triage(spark, tables).collect(), expected, tolerance=1e-5
    )


def test_triage_logs_metrics_and_writes_queue(spark, awkward_tables, tmp_path):
    settings = TriageSettings(c=10, queue_size=7, run_type="tuned")
    run_triage(
        spark,
        table_path(awkward_tables, "working_claims"),
        tmp_path / "log",
        tmp_path / "queue",
        settings,
    )
    weights = fit(load_hashed_examples(awkward_tables, TRAIN), c=10)
    _, *metrics = evaluate_model(weights, load_hashed_examples(awkward_tables, EVAL))
    [[_, record]], [[header, *queue]] = read_csv_files(
        tmp_path / "log"
    ), read_csv_files(tmp_path / "queue")
    assert record[1:] == [
        "tuned",
        *(str(round(float(metric), 4)) for metric in metrics),
    ]
    assert tuple(header) == QUEUE_COLUMNS
    most_uncertain = score_examples(
        weights, load_hashed_examples(awkward_tables, POOL)
    )[:7]
    assert [int(row[0]) for row in queue] == [
        example.id for example, _, _ in most_uncertain
    ]


def test_regularization_sweep(spark, tables):
    train = load_stored_examples(tables, TRAIN)
    held_out = load_stored_examples(tables, EVAL)
    expected = [
        (c, len(held_out), *evaluate_model(fit(train, c), held_out))
        for c in (0.01, 0.1, 1.0, 10.0, 100.0)
    ]
    assert_same_rows(
        training.regularization_sweep(spark, tables).collect(), expected, tolerance=1e-5
    )


def test_cross_validate_baseline(spark, tables):
    train = load_stored_examples(tables, TRAIN)
    expected = [
        (example.id, fold, example.label, p, u)
        for fold in range(5)
        for example, p, u in score_examples(
            fit([e for e in train if e.id % 5 != fold]),
            [e for e in train if e.id % 5 == fold],
        )
    ]
    assert_same_rows(
        training.cross_validate_baseline(spark, tables).collect(),
        expected,
        tolerance=1e-5,
    )


def test_learning_curve(spark, tables):
    train = load_stored_examples(tables, TRAIN)
    held_out = load_stored_examples(tables, EVAL)
    loss, _, _, f1 = evaluate_model(fit(train), held_out)
    rows = collect_sorted(training.learning_curve(spark, tables))
    assert [row[:3] for row in rows] == [
        (p, (p * len(train) + 99) // 100, len(held_out)) for p in (10, 25, 50, 100)
    ]
    assert rows[-1][3:] == pytest.approx((loss, f1), abs=1e-5)
    assert len({row[3] for row in rows}) == 4
    assert all(abs(row[4] - f1) <= 0.1 for row in rows if row[1] >= 400)


def test_single_class_sample_has_null_metrics(examples):
    single_positive = examples.withColumns(
        {LABEL: (col("id") == 100).cast("int"), "n_copies": lit(1).cast("bigint")}
    )
    smallest_row, full_row = collect_sorted(
        model_selection.compute_learning_curve(single_positive, [1, 100])
    )
    assert smallest_row[3:] == (None, None) and None not in full_row
    [all_negative_row] = collect_sorted(
        model_selection.compute_learning_curve(examples.withColumn(LABEL, lit(0)), [50])
    )
    assert all_negative_row[3:] == (None, None)


def test_per_flag_classifiers(spark, tables):
    flags_by_id = dict(sql_rows(tables, f"SELECT id, set_flags FROM {CLAIMS}"))
    train = load_stored_examples(tables, TRAIN)
    pool = distinct(load_stored_examples(tables, POOL))
    expected = []
    for flag in GREEN_FLAGS:
        flag_examples = [
            e._replace(label=int(flag in flags_by_id[e.id]))
            for e in train
            if e.id in flags_by_id
        ]
        if len({e.label for e in flag_examples}) == 2:
            expected += [
                (example.id, flag, p)
                for example, p, _ in score_examples(fit(flag_examples), pool)
            ]
    assert_same_rows(
        training.per_flag_classifiers(spark, tables).collect(), expected, tolerance=1e-5
    )


def test_flags_that_are_never_set_produce_no_rows(spark, awkward_tables, examples):
    result = model_selection.flag_probabilities(
        examples, read_table(spark, awkward_tables, "patent_claims"), "y02t"
    )
    assert result.columns == ["id", "flag", "p_flag"] and result.isEmpty()


def test_active_learning_matches_local_reference(spark, tables):
    train = load_stored_examples(tables, TRAIN)
    pool = distinct(load_stored_examples(tables, POOL))
    expected = []
    for round_number in (1, 2, 3):
        ranked = score_examples(fit(train), pool)
        expected += [(example.id, round_number, p, u) for example, p, u in ranked[:100]]
        train = train + [row[0] for row in ranked[:100]]
        pool = [row[0] for row in ranked[100:]]
    assert_same_rows(
        training.uncertainty_rounds(spark, tables).collect(), expected, tolerance=1e-5
    )


def test_active_learning_resumes_from_first_incomplete_round(
    examples, tmp_path, monkeypatch
):
    uninterrupted = active_learning.run_active_learning(
        examples, tmp_path / "unbroken", turns=2, k=10
    ).collect()
    fit_calls = []

    def fail_on_second_fit(*args, **kwargs):
        fit_calls.append(args)
        if len(fit_calls) == 2:
            raise InterruptedError
        return fit_classifier(*args, **kwargs)

    monkeypatch.setattr(active_learning, "fit_classifier", fail_on_second_fit)
    with pytest.raises(InterruptedError):
        active_learning.run_active_learning(
            examples, tmp_path / "stopped", turns=2, k=10
        )
    resumed = active_learning.run_active_learning(
        examples, tmp_path / "stopped", turns=2, k=10
    ).collect()
    assert len(fit_calls) == 3
    assert_same_rows(resumed, uninterrupted, tolerance=1e-6)


def test_classify_whole_corpus(spark, tables):
    claims = sql_rows(
        tables,
        f"SELECT id, source_split, is_green_silver, coalesce(text, '') FROM {CLAIMS} ORDER BY id",
    )
    scores = training.classify_whole_corpus(spark, tables).orderBy("id").toPandas()
    assert list(scores.iloc[:, :3].itertuples(index=False)) == [
        claim[:3] for claim in claims
    ]
    assert scores.p_green.between(0, 1).all()
    assert (scores.predicted == (scores.p_green > 0.5)).all() and (
        scores.u == 1 - 2 * abs(scores.p_green - 0.5)
    ).all()
    assert (
        scores.groupby(pd.Series([claim[3] for claim in claims])).p_green.nunique() == 1
    ).all()


def test_corpus_classifier_meets_auc_threshold_on_held_out_claims(spark, sample_tables):
    held_out = (
        training.classify_whole_corpus(spark, sample_tables)
        .where("source_split = 'test'")
        .toPandas()
    )
    positive_scores, negative_scores = (
        held_out.p_green[held_out[LABEL] == label].to_numpy() for label in (1, 0)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.8


def test_training_requires_both_classes(examples):
    for df in (examples.where(col(LABEL) == 1), examples.limit(0)):
        with pytest.raises(MissingClassError):
            fit_classifier(df)
    with pytest.raises(MissingClassError):
        model_selection.out_of_fold_scores(
            examples.withColumn(LABEL, (col("id") == 100).cast("int")), folds=2
        )


def test_fit_warns_when_max_iter_is_reached(examples, caplog):
    with caplog.at_level(logging.WARNING, "claimsift"):
        assert not fit_classifier(examples, max_iter=2).converged
    assert "did not converge" in caplog.text
    assert fit_classifier(examples).converged


def test_saved_model_can_be_reloaded_for_scoring(spark, tmp_path):
    models = [LinearModel(9.0, (1.0, 1.0)), LinearModel(0.0, (1 / 3, -1e-300))]
    assert [save_model(spark, model, tmp_path / "models") for model in models] == [1, 2]
    loaded = load_latest_model(spark.read.parquet(str(tmp_path / "models")))
    vectors = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [1.0])],
        "id long, embedding array<float>",
    )
    assert loaded == models[1]
    assert collect_sorted(predict_label(vectors, loaded).select("id", "predicted")) == [
        (1, 1),
        (2, 0),
        (3, None),
    ]


def test_all_models_are_ranked_across_multiple_passes(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(model_selection, "MODELS_PER_PASS", 3)
    assert_matches_sql(
        compare_saved_models(spark, awkward_tables),
        awkward_tables,
        COMPARE_SAVED_MODELS,
    )
