"""Queries that run the operators with production settings. Most take a session and a folder of the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    expr,
    format_string,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from claimsift.llm.chat_format import compute_conversation_digests, format_records
from claimsift.llm.exact_dedup import find_exact_duplicates
from claimsift.llm.jaccard_join import cluster_near_duplicates
from claimsift.llm.language_id import fit_language_model, identify_language
from claimsift.llm.license_templates import FAMILY_TEMPLATES, TEMPLATES
from claimsift.llm.licenses import fit_license_index, scan_licenses, prefilter_texts
from claimsift.llm.mixing import mix_sources, tempered_weights
from claimsift.llm.periodic_runs import find_periodic_runs
from claimsift.llm.quality import (
    QualityModel,
    assess_quality,
    fit_quality_model,
    filter_trusted_documents,
)
from claimsift.llm.segments import resolve_tokenizer_path
from claimsift.llm.sentence_pieces import encode_and_verify
from claimsift.llm.token_files import read_token_files, write_token_files
from claimsift.llm.url_aliases import infer_redirects, extract_declared_links
from claimsift.llm.url_filter import apply_url_rules, build_url_rules
from claimsift.llm.warc import read_warc, write_warc
from claimsift.runtime.workspace import interim_tables, create_scratch_folder, stored
from claimsift.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")

# Weight each source by the square root of its size, so that no single source dominates.
SOURCE_WEIGHTS = tempered_weights(0.5)

N_FOLDS, HELD_OUT_FOLD = 4, 2


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute quality metrics and a keep flag per document, using those labelled as good as the target corpus."""
    docs = _documents(spark, tables).select("doc_id", "text")
    return assess_quality(docs, labelled_quality_model(docs, tables)).drop("text")


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Resample and shuffle the corpus at its original size, downsampling large sources and upsampling small ones."""
    return mix_sources(_documents(spark, tables), SOURCE_WEIGHTS)


def piece_encodings(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    docs = _documents(spark, tables).select("doc_id", "text")
    return encode_and_verify(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizers)
    ).drop("text")


def token_file_round_trip(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizers)
    write_token_files(_documents(spark, tables), path, tokenizer_path, END_OF_DOCUMENT)
    documents = read_token_files(spark, path, as_bytes=True)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page by applying the URL rules to its own URL, its redirects and its declared links."""
    pages = read_table(spark, tables, "pages")
    links = extract_declared_links(pages).unionByName(infer_redirects(pages))
    rules = build_url_rules(spark, BLOCKED_URLS, ALLOWED_URLS)
    return apply_url_rules(pages.select("page_id", "url"), rules, links).drop("url")


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC with deduplicated payloads, then read back the record metadata."""
    path = create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, tables, "pages"), path)
    records = read_warc(spark, path, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == HELD_OUT_FOLD
    docs = _documents(spark, tables).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_language(docs.drop("lang"), model).drop("text")


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Label each document with the smallest id in its cluster (five-word shingles, Jaccard threshold of 0.75)."""
    return cluster_near_duplicates(_documents(spark, tables))


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, after whitespace normalization."""
    return find_exact_duplicates(_documents(spark, tables))


def license_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's license labels and the positions of the base phrases that identify a license family."""
    docs = _documents(spark, tables)
    family_template_ids = [TEMPLATES.index(template) for template in FAMILY_TEMPLATES]
    base_notices = F.filter(
        "notices", lambda notice: notice["template"].isin(family_template_ids)
    )
    with interim_tables(spark) as store:
        prefiltered = store(prefilter_texts(docs))
        scanned = scan_licenses(
            prefiltered, fit_license_index(prefiltered, text="terms"), n_words="n_words"
        )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("bigint").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def chat_round_trip(records: DataFrame) -> DataFrame:
    """Format JSON chat records of any layout in ``turn`` order, store them, and compute digests of the stored data."""
    return compute_conversation_digests(stored(format_records(records, order="turn")))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its longest run, and digests of all its runs and of its collapsed text."""
    longest = array_min(
        transform(
            "runs", lambda run: struct((-run["length"]).alias("rank"), run.alias("run"))
        )
    )
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    with_runs = find_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "longest", longest["run"]
    )
    return with_runs.select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def labelled_quality_model(docs: DataFrame, tables: str) -> QualityModel:
    """Fit a quality model that compares the trusted documents, according to the ``labels`` table, with all ``docs``."""
    texts = docs.select("doc_id", "text")
    return fit_quality_model(
        filter_trusted_documents(
            texts, read_table(docs.sparkSession, tables, "labels")
        ),
        texts,
    )


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents")
