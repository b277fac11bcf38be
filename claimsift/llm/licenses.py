"""Licence notice detection with a positional index of rare words, using only DataFrame functions.

1. Each template word is weighted by its inverse document frequency (IDF) across the corpus.
2. The rarer half of each template's words are indexed with their offsets, as is the rarest word of each key phrase.
3. Each text is matched against the index. A hit at position p for a word at offset o implies that the template starts
   at p - o, so postings that agree on that start, within the allowed drift, belong to the same notice.
4. A notice is reported if all key phrases match word for word and it covers enough of the template's indexed IDF.

Only hits are shuffled, never texts. The index size depends on the templates, so it does not grow with the corpus.
Tokenization dominates the cost, so ``prefilter_texts`` does it once for both fitting and scanning.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    collate,
    collect_list,
    collect_set,
    exists,
    explode_outer,
    forall,
    from_json,
    inline,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from claimsift.functions.columns import with_optimizer_barrier
from claimsift.llm.columns import ascii_lower, column, sanitize_text
from claimsift.llm.license_templates import TEMPLATES, WORD_PATTERN, LicenseTemplate
from claimsift.llm.survivors import build_row_key
from claimsift.operators.joins import attach_results
from claimsift.runtime.workspace import interim_tables, stored

MIN_SCORE = 0.5
MAX_DRIFT = 8

# Word separators. Java regexes match individually listed characters with one lookup, but test ranges sequentially.
_SEPARATOR_PATTERN = (
    "["
    + "".join(
        rf"\x{code:02X}" for code in range(128) if not re.match(WORD_PATTERN, chr(code))
    )
    + "]"
)
_POSTING_FIELDS = "word: string, template: int, offset: int, weight: bigint, phrase: string, phrase_no: int, before: int"
_ANCHORS_SCHEMA = (
    "map<string, array<struct<phrase: string, words: array<string>, before: int>>>"
)


@dataclass(frozen=True)
class LicenseIndex:
    """Templates and the IDF of their words, stored as integer thousandths so that sums are order-independent."""

    templates: tuple[LicenseTemplate, ...]
    idf: Mapping[str, int]

    def postings(self) -> list[dict]:
        """Build the postings. The rarest word of each key phrase also records the phrase and its offset within it."""
        postings = []
        for template_idx, template in enumerate(self.templates):
            words = template.words
            weights = [self.idf[word] for word in words]
            rarest_first = sorted(
                range(len(words)), key=weights.__getitem__, reverse=True
            )
            indexed = {
                offset: {} for offset in rarest_first[: math.ceil(len(words) / 2)]
            }
            for phrase_no, (start, phrase) in enumerate(template.key_phrases):
                offset = max(range(start, start + len(phrase)), key=weights.__getitem__)
                indexed[offset] = {
                    "phrase": " ".join(phrase),
                    "phrase_no": phrase_no,
                    "before": offset - start,
                }
            postings += [
                {
                    "word": words[offset],
                    "template": template_idx,
                    "offset": offset,
                    "weight": weights[offset],
                }
                | anchor
                for offset, anchor in indexed.items()
            ]
        return postings


def prefilter_texts(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Reduce each row to the inputs for fitting and scanning: ``doc_id``, ``n_words``, ``terms`` and ``text``.

    ``terms`` lists the template words found in the text, so fitting on it gives the same index as the full texts.
    ``text`` is kept in full if it contains every key phrase word of at least one template. Otherwise it cannot contain
    a notice and is set to null. Materialize the result, since it is read twice. Null and duplicate ids are preserved,
    null texts have no words, and other columns are ignored.
    """
    vocabulary = sorted({word for template in templates for word in template.words})
    required_by_template = [
        [word for _, phrase in template.key_phrases for word in phrase]
        for template in templates
    ]
    words = tokenize_license_text(text, ascii_only=all(map(str.isascii, vocabulary)))
    tokenized_df = docs.select(
        column(key).alias("doc_id"),
        sanitize_text(text).alias("text"),
        words.alias("words"),
    )
    matched_terms = array_intersect("words", lit(vocabulary)).alias("present")
    terms_df = tokenized_df.select(
        "doc_id", "text", size("words").cast("bigint").alias("n_words"), matched_terms
    )
    is_candidate = exists(
        _typed_literal(required_by_template, "array<array<string>>"),
        lambda required_words: forall(
            required_words, lambda word: array_contains("present", word)
        ),
    )
    return terms_df.select(
        "doc_id",
        "n_words",
        array_join("present", " ").alias("terms"),
        when(is_candidate, col("text")).alias("text"),
    )


def fit_license_index(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text: str = "text",
) -> LicenseIndex:
    """Compute the IDF of each template word in a single pass that collects one count per word.

    The templates also count as documents, so words that distinguish licences get a higher IDF even in an empty corpus.
    Every row counts, including duplicates, and null texts have no words. Other columns are ignored.
    """
    if not templates:
        raise ValueError("there is no template to look for")
    doc_freqs = Counter(word for template in templates for word in set(template.words))
    # The empty string is never a token, so use it as a sentinel to count documents.
    terms = array_append(
        array_intersect(tokenize_license_text(text), lit(sorted(doc_freqs))), ""
    )
    doc_freqs.update(
        dict(
            docs.select(explode_outer(terms).alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
    )
    n_docs = doc_freqs.pop("", 0) + len(templates)
    idf = {
        word: round(1_000 * math.log(1 + n_docs / doc_freq))
        for word, doc_freq in doc_freqs.items()
    }
    return LicenseIndex(tuple(templates), idf)


def scan_licenses(
    docs: DataFrame,
    index: LicenseIndex,
    min_score: float = MIN_SCORE,
    max_drift: int = MAX_DRIFT,
    key: str = "doc_id",
    text: str = "text",
    n_words: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``notices``, their sorted ``labels`` and the best ``score`` for each input row.

    Each notice has ``word`` (the zero-based start position of its first key phrase), its ``template`` index, ``label``
    and ``score``: the fraction of the template's indexed IDF found within ``max_drift`` words of its expected
    position. Notices may overlap, and are ordered by word and then template.

    Texts are scanned in full. Null, empty and unmatched texts get empty lists and a score of 0. The integer ``key`` may
    be null or duplicated, since each row is scored on its own text. Empty input produces empty output. Other columns
    are ignored, except the one named by ``n_words``, which holds word counts precomputed by ``prefilter_texts``.
    """
    if max_drift < 0:
        raise ValueError(f"the drift cannot be {max_drift} words")
    postings = index.postings()
    known_count = (column(n_words) if n_words else lit(None)).alias("n_words")
    words_df = docs.select(
        *build_row_key(docs, key, text),
        known_count,
        with_optimizer_barrier(tokenize_license_text(text)).alias("words"),
    )
    word_count = coalesce("n_words", size("words")).cast("bigint").alias("n_words")
    with interim_tables(docs.sparkSession) as store:
        hits_df = store(
            words_df.select(
                "doc_id",
                "handle",
                word_count,
                _match_postings(col("words"), postings).alias("hits"),
            )
        )
        notices = _find_notices(hits_df, index.templates, postings, max_drift).where(
            col("notice.score") >= min_score
        )
        notices_by_doc = notices.groupBy("handle").agg(
            sort_array(collect_list("notice")).alias("notices")
        )
        result_df = attach_results(hits_df.drop("hits"), notices_by_doc, "handle").drop(
            "handle"
        )
        summary_cols = {
            "notices": coalesce("notices", array()),
            "labels": coalesce(sort_array(array_distinct("notices.label")), array()),
            "score": coalesce(array_max("notices.score"), lit(0.0)),
        }
        return stored(result_df.withColumns(summary_cols))


def tokenize_license_text(text: str, ascii_only: bool = False) -> Column:
    """Tokenize a column for scanning by lowercasing A to Z and splitting on ASCII punctuation and whitespace.

    Set ``ascii_only`` if the tokens are only counted and compared with ASCII words. It allows non-ASCII letters to be
    lowercased too, which is several times faster.
    """
    sanitized = sanitize_text(text)
    lowered = ascii_lower(sanitized)
    if ascii_only:
        # Collation makes this independent of the JVM locale. Only the Kelvin sign can turn a non-ASCII word into ASCII.
        unicode_lowered = collate(lower(collate(sanitized, "UNICODE")), "UTF8_BINARY")
        lowered = when(sanitized.contains("\N{KELVIN SIGN}"), lowered).otherwise(
            unicode_lowered
        )
    return array_remove(split(lowered, f"{_SEPARATOR_PATTERN}+"), "")


def _match_postings(words: Column, postings: list[dict]) -> Column:
    """Return the ``position`` of each indexed ``word`` in a text, with the key phrases ``verified`` around it."""
    anchors = defaultdict(list)
    for word, phrase, n_before in sorted(
        {(p["word"], p["phrase"], p["before"]) for p in postings if "phrase" in p}
    ):
        anchors[word].append(
            {"phrase": phrase, "words": phrase.split(" "), "before": n_before}
        )
    indexed_words = sorted({posting["word"] for posting in postings})

    def match_word(word: Column, position: Column) -> Column:
        def matches_phrase(anchor: Column) -> Column:
            start = position - anchor["before"]
            return when(
                start >= 0,
                F.slice(words, start + 1, size(anchor["words"])) == anchor["words"],
            )

        verified = F.filter(
            try_element_at(_typed_literal(anchors, _ANCHORS_SCHEMA), word),
            matches_phrase,
        )["phrase"]
        hit = struct(
            position.alias("position"), word.alias("word"), verified.alias("verified")
        )
        return when(word.isin(indexed_words), hit)

    return when(
        size(array_intersect(words, lit(indexed_words))) > 0,
        array_compact(transform(words, match_word)),
    )


def _find_notices(
    df: DataFrame,
    templates: Sequence[LicenseTemplate],
    postings: list[dict],
    max_drift: int,
) -> DataFrame:
    """Return ``handle`` and ``notice`` wherever a template's first key phrase matches and its others align with it."""
    hits_df = df.select("handle", inline("hits")).distinct()
    postings_df = df.sparkSession.tvf.inline(
        _typed_literal(postings, f"array<struct<{_POSTING_FIELDS}>>")
    )
    aligned_df = hits_df.join(broadcast(postings_df), "word").withColumn(
        "start", col("position") - col("offset")
    )

    drift_window = (
        Window.partitionBy("handle", "template")
        .orderBy("start")
        .rangeBetween(-max_drift, max_drift)
    )
    matched_phrase_no = when(
        array_contains("verified", col("phrase")), col("phrase_no")
    )
    windowed_df = aligned_df.withColumns(
        {
            "phrases": collect_set(matched_phrase_no).over(drift_window),
            "present": collect_set(struct("offset", "weight")).over(drift_window),
        }
    )

    def lookup_by_template(values: Iterable) -> Column:
        return lit(list(values))[col("template")]

    total_weights = Counter()
    for posting in postings:
        total_weights[posting["template"]] += posting["weight"]
    matched_weight = aggregate(
        "present.weight", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    notice = struct(
        (col("position") - col("before")).cast("bigint").alias("word"),
        "template",
        lookup_by_template(template.label for template in templates).alias("label"),
        (matched_weight / lookup_by_template(total_weights.values())).alias("score"),
    )
    has_all_phrases = size("phrases") == lookup_by_template(
        len(template.key_phrases) for template in templates
    )
    return windowed_df.where((matched_phrase_no == 0) & has_all_phrases).select(
        "handle", notice.alias("notice")
    )


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
