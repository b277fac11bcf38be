import os
import random
import re
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, nullif

from claimsift.models.encoders import (
    HashingEncoder,
    OnnxSentenceEncoder,
    SentenceTransformerEncoder,
)
from claimsift.models.linear import LinearModel
from claimsift.operators.classifier import predict_probability
from claimsift.operators.embedding import embed_text, score_text
from claimsift.plans.encode import run_encode
from claimsift.runtime.session import session_settings
from tests.helpers import assert_same_rows, executed_plan, hashed_vector, collect_sorted
from tests.toy_model import write_toy_model


def make_stub_encoder(encode, is_cheap=True):
    return SimpleNamespace(load=lambda: encode, is_cheap=is_cheap)


def make_claims_df(spark, n):
    return spark.range(n, numPartitions=1).withColumn("text", col("id").cast("string"))


@given(
    texts=st.lists(st.text(), min_size=1, max_size=5),
    width=st.sampled_from([1, 64, 100]),
)
def test_hashing_encoder_matches_reference(texts, width):
    assert np.array_equal(
        HashingEncoder(width).load()(texts),
        [hashed_vector(text, width) for text in texts],
    )


def test_hashing_encoder_ignores_case_word_order_and_separators():
    first, second = HashingEncoder().load()(
        ["Solar panel, solar_roof", "roof\tSOLAR-solar\r\npanel!"]
    )
    assert np.array_equal(first, second)


def test_custom_encoder_receives_batches_of_32_with_nulls_as_empty_strings(spark):
    claims_df = make_claims_df(spark, 70).withColumn("text", nullif("text", lit("0")))
    encoder = make_stub_encoder(
        lambda texts: [[len(texts), len(text)] for text in texts]
    )
    vectors = [row.embedding for row in embed_text(claims_df, encoder).collect()]
    assert vectors == [[32 if n < 64 else 6, len(str(n or ""))] for n in range(70)]


def test_expensive_encoder_runs_on_all_cores_and_is_evaluated_once(spark):
    vectors_df = embed_text(
        make_claims_df(spark, 80),
        make_stub_encoder(lambda texts: [[len(texts)]] * len(texts), False),
    )
    assert [row.embedding for row in vectors_df.collect()] == [[10]] * 80
    assert (
        executed_plan(vectors_df.where("embedding[0] > 0")).count("ArrowEvalPython")
        == 1
    )


def test_expensive_encoder_is_loaded_once_per_worker(spark):
    def load():
        load_id = random.SystemRandom().randrange(2**24)
        return lambda texts: [[os.getpid(), load_id]] * len(texts)

    with session_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        rows = embed_text(
            make_claims_df(spark, 100), SimpleNamespace(load=load)
        ).collect()
    loads = {tuple(row.embedding) for row in rows}
    assert len(loads) == len({worker_pid for worker_pid, _ in loads}) < 100


def test_score_text_matches_scoring_embeddings(spark):
    encoder = make_stub_encoder(
        lambda texts: [
            [0.1 * int(text), np.inf if text == "3" else 0.7] for text in texts
        ]
    )
    claims_df = make_claims_df(spark, 40)
    model = LinearModel(-1.0, (0.3, 0.9))
    expected_df = predict_probability(embed_text(claims_df, encoder), model).drop(
        "embedding"
    )
    assert_same_rows(
        score_text(claims_df, encoder, model).collect(), expected_df.collect()
    )


def test_embed_text_fails_when_encoder_drops_rows(spark):
    with pytest.raises(PySparkException, match="one row per text"):
        embed_text(
            make_claims_df(spark, 3), make_stub_encoder(lambda texts: [[1.0]])
        ).collect()


def test_restart_after_failure_encodes_only_claims_without_vectors(spark, tmp_path):
    path = tmp_path / "vectors"
    corpus_df = make_claims_df(spark, 90).union(make_claims_df(spark, 10))

    def fail_after_first_save(texts):
        if list(path.glob("part-*")):
            raise MemoryError("made-up failure")
        return [[1.0]] * len(texts)

    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        run_encode(
            corpus_df, path, make_stub_encoder(fail_after_first_save), save_every=30
        )
    vectors = collect_sorted(
        run_encode(
            corpus_df, path, make_stub_encoder(lambda texts: [[2.0]] * len(texts))
        )
    )
    assert [claim_id for claim_id, _ in vectors] == list(range(90))
    assert sorted(vector for _, vector in vectors) == [[1.0]] * 30 + [[2.0]] * 60
    assert (
        collect_sorted(
            run_encode(corpus_df, path, make_stub_encoder(fail_after_first_save))
        )
        == vectors
    )


def test_vector_table_rejects_different_encoder(spark, tmp_path):
    path = tmp_path / "vectors"
    assert (
        run_encode(make_claims_df(spark, 5).limit(0), path, HashingEncoder(4)).count()
        == 0
    )
    run_encode(make_claims_df(spark, 5), path, HashingEncoder(8))
    for other_encoder in (
        HashingEncoder(16),
        OnnxSentenceEncoder("model"),
        make_stub_encoder(lambda texts: [[1.0]] * len(texts)),
    ):
        with pytest.raises(ValueError, match="holds the vectors of hashing:8"):
            run_encode(make_claims_df(spark, 9), path, other_encoder)
    vectors = collect_sorted(
        run_encode(make_claims_df(spark, 9), path, HashingEncoder(8))
    )
    assert [(claim_id, len(vector)) for claim_id, vector in vectors] == [
        (n, 8) for n in range(9)
    ]


def test_onnx_encoder_mean_pools_all_tokens_when_text_exceeds_max_tokens(
    spark, tmp_path
):
    token_vectors = write_toy_model(tmp_path, ["solar", "wind", "gear"], width=5)
    texts = ["solar wind", "gear " * 100 + "solar unheard-of", "wind", "", None]
    claims_df = spark.createDataFrame(enumerate(texts), "id long, text string")
    encoder = OnnxSentenceEncoder(str(tmp_path), max_tokens=8)
    vectors = [vector for *_, vector in collect_sorted(embed_text(claims_df, encoder))]
    unk_vector = token_vectors["[UNK]"]
    means = [
        np.mean([token_vectors.get(word, unk_vector) for word in text.split()], axis=0)
        for text in texts[:3]
    ]
    assert np.allclose(vectors, [*means, np.zeros(5), np.zeros(5)], atol=1e-5)
    assert np.allclose(encoder.load()(texts[:4]), vectors[:4], atol=1e-5)


def test_sentence_transformer_splits_long_texts_into_windows_without_truncation(
    monkeypatch,
):
    batches = []

    # Stub the sentence-transformers interface so the tests do not depend on the real package.
    class StubTokenizer:
        def num_special_tokens_to_add(self):
            return 2

        def __call__(self, text, **_):
            return {
                "offset_mapping": [word.span() for word in re.finditer(r"\S+", text)]
            }

    def encode(texts, **_):
        batches.append(texts)
        return np.array([[len(text.split())] for text in texts])

    stub_model = SimpleNamespace(
        max_seq_length=5, tokenizer=StubTokenizer(), encode=encode
    )
    stub_package = SimpleNamespace(SentenceTransformer=lambda name, device: stub_model)
    monkeypatch.setitem(sys.modules, "sentence_transformers", stub_package)
    vectors = SentenceTransformerEncoder("made-up").load()([" a b ", "a b c d", ""])
    assert batches == [[" a b ", "a b c ", "d"], [""]]
    assert vectors.tolist() == [[2], [(3 * 3 + 1 * 1) / 4], [0]]


def test_import_error_names_missing_model_package(monkeypatch):
    monkeypatch.setitem(sys.modules, "sentence_transformers", None)
    with pytest.raises(ImportError, match="sentence-transformers package"):
        SentenceTransformerEncoder("made-up").load()
