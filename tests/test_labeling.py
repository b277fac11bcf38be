import math

import pytest

from claimsift.operators.labeling import (
    filter_class_with_flags,
    filter_class,
    flag_report,
    select_flags,
    silver_label,
)
from claimsift.sources.corpus import read_corpus, stage_corpus
from claimsift.sources.tables import read_table
from tests.helpers import row_multiset, collect_sorted


@pytest.fixture
def corpus(spark, awkward_tables):
    return read_table(spark, awkward_tables, "patent_claims")


def test_silver_label_is_derived_from_flag_sum(spark):
    cases = [
        (0.0, 0.0, 0),
        (1.0, 0.0, 1),
        (1.0, 1.0, 1),
        (None, 1.0, 1),
        (None, None, 0),
        (math.nan, 0.0, 0),
        (math.nan, 1.0, 1),
        (1.0, -1.0, 0),
        (math.inf, -math.inf, 0),
    ]
    df = spark.createDataFrame(cases, "y02a double, y02b double, expected int")
    assert [row.is_green_silver for row in silver_label(df).collect()] == [
        expected for *_, expected in cases
    ]


def test_flag_prefix_is_case_sensitive_and_names_allow_special_characters(spark):
    df = spark.createDataFrame(
        [(1, 0, False, 1), (2, 0, True, 0)], ["id", "Y02.E", "Y02`T 10/7", "y02z"]
    )
    assert select_flags(df, "Y02").columns == ["id", "Y02.E", "Y02`T 10/7"]
    assert collect_sorted(filter_class(silver_label(df, "Y02")).select("id")) == [(2,)]
    assert collect_sorted(flag_report(df, "Y02")) == [
        ("Y02.E", 0, 0, 0, 0),
        ("Y02`T 10/7", 1, 0, 0, 1),
    ]


@pytest.mark.parametrize("operator", [silver_label, select_flags, flag_report])
def test_corpus_without_flag_columns_is_rejected(corpus, operator):
    with pytest.raises(ValueError, match="no flag column"):
        operator(corpus, "z99")


def test_each_row_belongs_to_exactly_one_class(corpus):
    green_ids, other_ids = (
        row_multiset(filter_class_with_flags(corpus, label).select("id"))
        for label in (1, 0)
    )
    assert green_ids + other_ids == row_multiset(corpus.select("id"))


def test_flag_report_includes_every_flag_for_empty_corpus(corpus):
    assert [row[1:] for row in collect_sorted(flag_report(corpus.limit(0)))] == [
        (0, 0, 0, 0)
    ] * 8


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_reads_only_requested_split_partition(spark, corpus, tmp_path, file_format):
    stage_corpus(corpus, tmp_path, file_format)
    loaded = read_corpus(spark, tmp_path, "test", file_format)
    assert all("/source_split=test/" in path for path in loaded.inputFiles())
    assert row_multiset(loaded.select("id", "text")) == row_multiset(
        corpus.where("source_split = 'test'").select("id", "text")
    )


def test_resolves_split_by_directory_name(spark, corpus, tmp_path):
    corpus.drop("source_split").write.parquet(str(tmp_path / "train"))
    assert read_corpus(spark, tmp_path).count() == corpus.count()


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_text_format_round_trip_preserves_labels(spark, corpus, tmp_path, file_format):
    stage_corpus(corpus, tmp_path, file_format)
    loaded = read_corpus(spark, tmp_path, "train", file_format)
    expected = corpus.where("source_split = 'train'")
    labels = [
        row_multiset(
            silver_label(df).select("id", "text", "is_green_silver").fillna("")
        )
        for df in (loaded, expected)
    ]
    assert labels[0] == labels[1]


def test_resolves_split_by_file_name(spark, tmp_path):
    for claim_id, name in enumerate(
        ["train-00000-of-00002", "train-00001-of-00002", "test", "train-extra"]
    ):
        (tmp_path / f"{name}.json").write_text(f'{{"id": {claim_id}, "text": "a"}}')
    assert collect_sorted(
        read_corpus(spark, tmp_path, "train", "json").select("id")
    ) == [(0,), (1,)]
    assert collect_sorted(
        read_corpus(spark, tmp_path, "test", "json").select("id")
    ) == [(2,)]


def test_read_corpus_raises_on_missing_split_or_column(spark, corpus, tmp_path):
    corpus.drop("text").write.partitionBy("source_split").parquet(
        str(tmp_path / "corpus")
    )
    with pytest.raises(ValueError, match="no split 'validation'"):
        read_corpus(spark, tmp_path / "corpus", "validation")
    with pytest.raises(ValueError, match=r"lacks the column\(s\) text"):
        read_corpus(spark, tmp_path / "corpus", "train")
