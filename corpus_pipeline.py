"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes the session, the output of the previous stage, and the folder of the standard tables. All but the last
preserve the input columns, including any extra columns regardless of their names. All stages process texts of any
length without truncation, and return an empty table for empty input.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. Rerunning after an interruption skips completed stages.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimsift.llm.chunks import limit_arrow_batch_size
from claimsift.llm.columns import hash_join_key
from claimsift.llm.exact_dedup import drop_exact_duplicates
from claimsift.llm.jaccard_join import drop_near_duplicates
from claimsift.llm.mixing import shuffle_mixture, mix_sources
from claimsift.llm.quality import filter_quality
from claimsift.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, labelled_quality_model
from claimsift.llm.segments import resolve_tokenizer_path
from claimsift.llm.sentence_pieces import encode_and_verify
from claimsift.llm.stages import run_stages
from claimsift.operators.copies import (
    COPY_NO,
    N_COPIES,
    ROW_DIGEST,
    deduplicate_with_counts,
    expand_copies,
    with_row_digest,
)
from claimsift.runtime.locations import PathLike
from claimsift.runtime.session import start_session
from claimsift.runtime.workspace import create_scratch_folder, stored

# By the last stage the executor heaps have reached their maximum size, which leaves little memory outside the heap.
ENCODING_BATCH_BYTES = 2**18
ENCODING_CACHED_WORDS = 100_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or dissimilar to those labelled as good.

    Null and empty texts are dropped. The filter depends only on the text, so duplicate rows and nulls in other columns
    get no special treatment.
    """
    return filter_quality(docs, labelled_quality_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id.

    Null text is treated as empty. Duplicate rows are reduced to one, and all rows with a null id are kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of texts linked by Jaccard similarity >= 0.75 on five-word shingles.

    Null texts and texts without words never match. Duplicate rows are reduced to one, and all rows with a null id are
    kept.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources, upsample small ones and shuffle. Upsampled documents keep their ids.

    A null source is treated as its own source, and null and empty texts are sampled like any other. Rows with the same
    id and source are sampled the same number of times, even if the id is null.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, annotate=False)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, record whether they round-trip, and restore the mixture's order.

    All rows are kept, and null or empty texts have no token ids. Duplicate rows are encoded once and numbered by
    ``copy_no``. The output is sorted by ``shuffle_key``, the key assigned during mixing, which is the same on any
    cluster, so training runs are reproducible. Added columns overwrite input columns of the same name, and any
    ``n_copies`` column is dropped.
    """
    distinct_df = deduplicate_with_counts(
        with_row_digest(docs.drop(N_COPIES, COPY_NO)), ROW_DIGEST
    ).drop(*ROW_DIGEST)
    encoded_df = encode_and_verify(
        distinct_df,
        resolve_tokenizer_path(PIECE_MODEL),
        cached_words=ENCODING_CACHED_WORDS,
    )
    with limit_arrow_batch_size(spark, ENCODING_BATCH_BYTES):
        encoded_df = stored(encoded_df.drop("text"))
    expanded_df = expand_copies(encoded_df, encoded_df.agg(F.max(N_COPIES)).first()[0])
    return shuffle_mixture(
        expanded_df, col("doc_id"), hash_join_key(col("source").cast("string"))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("mix_sources", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str, folder: PathLike | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Pass a ``folder`` to persist the result and make the run resumable."""
    return run_stages(
        spark,
        STAGES,
        sf_dir,
        ["documents", "labels"],
        folder or create_scratch_folder(spark, "pipeline"),
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the run's progress and, in its subfolder corpus, the result",
    )
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
