"""Tests for the corpus pipeline. The injected documents are synthetic, derived from the sample tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, expr, lit

import corpus_pipeline
from claimsift.llm.mixing import mix_sources
from claimsift.llm.queries import SOURCE_WEIGHTS
from claimsift.llm.stages import run_stages
from claimsift.runtime.session import session_settings
from claimsift.runtime.workspace import stored
from claimsift.sources.tables import read_table
from tests.helpers import sql_rows
from tests.llm.corpora import documents, generate_text, with_clashing_columns

GOOD_DOCUMENT_SQL = """
SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND toxic = 0 AND length(text) > 3000
ORDER BY doc_id LIMIT 1
"""
COPY, NEAR_COPY, REPETITIVE, WITHOUT_TEXT = range(10**9, 10**9 + 4)


@pytest.fixture
def write_tables(sample_tables, tmp_path):
    def write(include_sample, extra_rows):
        sample = pq.read_table(f"{sample_tables}/documents.parquet")
        parts = [
            sample if include_sample else sample[:0],
            pa.Table.from_pylist(extra_rows, sample.schema),
        ]
        pq.write_table(pa.concat_tables(parts), tmp_path / "documents.parquet")
        pq.write_table(
            pq.read_table(f"{sample_tables}/labels.parquet"),
            tmp_path / "labels.parquet",
        )
        return str(tmp_path)

    return write


def test_each_stage_drops_expected_documents(spark, sample_tables, write_tables):
    [(text,)] = sql_rows(sample_tables, GOOD_DOCUMENT_SQL)
    injected_texts = {
        COPY: text.replace(" ", "  "),
        NEAR_COPY: f"{text} the end",
        WITHOUT_TEXT: None,
    }
    injected_texts[REPETITIVE] = "so " * 300_000
    tables_dir = write_tables(
        True,
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()]
        * 2,
    )
    stage_dfs = [
        with_clashing_columns(
            read_table(spark, tables_dir, "documents"), "kept", "handle", "copy_no"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], tables_dir)))

    raw, filtered, exact_deduped, near_deduped, mixed, encoded = (
        [row.doc_id for row in df.collect()] for df in stage_dfs
    )
    assert [
        injected_texts.keys() & ids for ids in (filtered, exact_deduped, near_deduped)
    ] == [{COPY, NEAR_COPY}, {NEAR_COPY}, set()]
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert len(near_deduped) == len(set(near_deduped)) > 0.6 * len(raw)
    assert len(mixed) > len(set(mixed)) and sorted(encoded) == sorted(mixed)
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert stage_dfs[-1].where("NOT round_trip OR n_pieces = 0").count() == 0


@pytest.mark.parametrize("rows", [[], [{"doc_id": 1}, {"text": ""}]])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, write_tables, rows):
    result_df = corpus_pipeline.run(spark, write_tables(False, rows))
    assert result_df.collect() == [] and "piece_ids" in result_df.columns


def test_output_preserves_mixture_order_across_shuffle_partition_counts(spark):
    texts = [
        generate_text(n, 200_000 if n == 5 else 9) if n else None for n in range(120)
    ]
    docs_df = documents(spark, texts).withColumn(
        "source", expr("nullif(string(doc_id % 5 > 0), 'true')")
    )
    expected_df = mix_sources(docs_df, SOURCE_WEIGHTS).select(
        "doc_id", "copy_no", "shuffle_key"
    )
    for n_partitions in ("7", "12"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            mixed_df = stored(corpus_pipeline.mix_to_target_weights(spark, docs_df, ""))
            encoded_df = corpus_pipeline.encode_as_pieces(spark, mixed_df, "").where(
                "round_trip"
            )
            assert (
                encoded_df.select(*expected_df.columns).collect()
                == expected_df.collect()
            )


def test_restart_skips_completed_stages_unless_input_changed(
    spark, write_tables, tmp_path
):
    def make_append_stage(name):
        def stage(_spark, docs_df, _tables_dir):
            started_stages.append(name)
            if started_stages == list("abc"):
                raise InterruptedError
            return docs_df.withColumn("text", concat("text", lit(name)))

        return name, stage

    def run_pipeline():
        return (
            run_stages(
                spark,
                list(map(make_append_stage, "abcd")),
                tables_dir,
                ["documents"],
                tmp_path / "run",
            )
            .first()
            .text
        )

    started_stages = []
    tables_dir = write_tables(False, [{"text": "first "}])
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert (run_pipeline(), run_pipeline(), "".join(started_stages)) == (
        "first abcd",
        "first abcd",
        "abccd",
    )
    assert sorted(path.name.split("-")[0] for path in (tmp_path / "run").iterdir()) == [
        "_progress",
        "b",
        "corpus",
    ]
    write_tables(False, [{"text": "second "}])
    assert run_pipeline() == "second abcd"
