"""All files and copyright holders in these tests are fictional."""

import random
import re
from collections import Counter

import pytest

from claimsift.llm import queries
from claimsift.llm.license_templates import (
    GRANT_TEMPLATES,
    TEMPLATES,
    WORD_PATTERN,
    LicenseTemplate,
)
from claimsift.llm.licenses import (
    fit_license_index,
    tokenize_license_text,
    scan_licenses,
    prefilter_texts,
)
from claimsift.llm.queries import license_findings
from tests.helpers import with_read_counter, collect_sorted, sql_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

GRANT_TEXTS = {template.label: " ".join(template.words) for template in GRANT_TEMPLATES}


def scan(spark, texts, ids=None):
    docs = documents(spark, texts, ids)
    return scan_licenses(docs, fit_license_index(docs)).orderBy("doc_id").collect()


def brute_force_notices(words, index, min_score, drift):
    """Find license notices by checking every template at every word position."""

    def matches_at(pos, phrase):
        return pos >= 0 and tuple(words[pos : pos + len(phrase)]) == phrase

    notices = []
    shifts = range(-drift, drift + 1)
    all_postings = index.postings()
    for pos in range(len(words)):
        for template_id, template in enumerate(index.templates):
            (anchor_offset, anchor), *others = template.key_phrases
            start, postings = pos - anchor_offset, [
                p for p in all_postings if p["template"] == template_id
            ]
            has_others = all(
                any(matches_at(start + offset + shift, phrase) for shift in shifts)
                for offset, phrase in others
            )
            matched = [
                p
                for p in postings
                if any(
                    matches_at(start + p["offset"] + shift, (p["word"],))
                    for shift in shifts
                )
            ]
            score = sum(p["weight"] for p in matched) / sum(
                p["weight"] for p in postings
            )
            if matches_at(pos, anchor) and has_others and score >= min_score:
                notices.append((pos, template_id, template.label, score))
    return notices


def test_license_findings(spark, sample_tables):
    texts = sql_rows(
        sample_tables, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    findings = collect_sorted(license_findings(spark, sample_tables))
    assert [row[:6] for row in findings] == [
        (doc_id, *plain.base_license_findings(text)) for doc_id, text in texts
    ]
    phrase_labels = {
        "MIT License": "mit",
        "Apache License": "apache-2.0",
        "BY-NC": "cc-by-nc",
        "version 3": "gpl-3.0",
    }
    for (_, text), (*_, base_labels, labels, score) in zip(
        texts, findings, strict=True
    ):
        matched_labels = {
            label for phrase, label in phrase_labels.items() if phrase in (text or "")
        }
        assert labels == ",".join(
            sorted(matched_labels | set(filter(None, base_labels.split(","))))
        )
        assert score == (1 if labels else 0)


@pytest.mark.parametrize(("min_score", "drift"), [(0.0, 0), (0.7, 2)])
def test_indexed_scan_matches_brute_force(spark, min_score, drift):
    templates = [
        LicenseTemplate("one", "a b {{c d}} e f a {{b}} c e"),
        LicenseTemplate("two", "{{a a}}"),
        LicenseTemplate("three", "{{f a b}} d d e c {{a b}}"),
        LicenseTemplate("three", "e {{a b}} f f d"),
    ]
    rng = random.Random(13)
    texts = [
        rng.choices("abcdefx", [9, 7, 4, 3, 2, 1, 2], k=rng.randrange(60))
        for _ in range(300)
    ]
    docs = documents(spark, [" ".join(words) for words in texts])
    index = fit_license_index(docs, templates)
    frequencies = Counter(
        word
        for words in [*texts, *(t.words for t in templates)]
        for word in set(words) - {"x"}
    )
    assert sorted(index.idf, key=index.idf.get) == [
        word for word, _ in frequencies.most_common()
    ]
    expected = [
        (doc_id, brute_force_notices(words, index, min_score, drift))
        for doc_id, words in enumerate(texts)
    ]
    assert (
        collect_sorted(
            scan_licenses(docs, index, min_score, drift).select("doc_id", "notices")
        )
        == expected
    )
    assert len({notice[1] for _, notices in expected for notice in notices}) >= 3


def test_detects_every_template_in_comment_block(spark):
    texts = [
        f"{generate_text(n, 40)}\n# {'\n# '.join(t.words).upper()}\n{generate_text(-n, 9)}"
        for n, t in enumerate(TEMPLATES)
    ]
    for template_id, (template, row) in enumerate(
        zip(TEMPLATES, scan(spark, texts), strict=True)
    ):
        assert (
            40 + template.key_phrases[0][0],
            template_id,
            template.label,
            1.0,
        ) in row.notices


def test_tolerates_rewording_but_requires_exact_key_phrases(spark):
    cases = {
        GRANT_TEXTS["bsd-3-clause"].replace(
            "the copyright holder", "Example Widgets and Sons of Sampletown"
        ): "bsd-3-clause",
        GRANT_TEXTS["mit"]
        .replace("merge publish ", "")
        .replace("any person", "any natural or legal person"): "mit",
        GRANT_TEXTS["mit"].replace("free of charge", "for a charge"): None,
        GRANT_TEXTS["mit"].replace("without restriction", "with one restriction"): None,
        GRANT_TEXTS["mit"].replace("associated", generate_text(0, 50)): None,
        f"Permission is hereby granted, free of charge {generate_text(1, 20)} without restriction": None,
        " ".join(reversed(GRANT_TEXTS["isc"].split())): None,
        "The Apache helicopter, version 2.0, needs a license": None,
        "the GNU Lesser General Public License as published by the Free Software Foundation, either version 3": (
            "gpl,lgpl-3.0"
        ),
    }
    rows = scan(spark, list(cases))
    assert [",".join(row.labels) or None for row in rows] == list(cases.values())
    assert 0.5 < rows[1].score < 1


def test_edge_case_texts_match_base_phrase_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "by cc",
        "CC_BY cc\N{NO-BREAK SPACE}by cc cc by",
        "rights reserved",
        "All\0rights\nRESERVED",
    ]
    texts += [
        "cc by " * 5_000,
        f"{'word ' * 200_000}General Public License",
        "general public licenseé",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings = collect_sorted(license_findings(spark, str(tmp_path)))
    assert [row[1:6] for row in findings] == [
        plain.base_license_findings(text) for text in texts
    ]


def test_scans_rows_independently_of_ids_and_other_columns(spark):
    rows = [
        (None, "MIT License"),
        (None, None),
        (1, "CC BY"),
        (1, "CC BY"),
        (1, "nothing"),
    ]
    ids, texts = zip(*rows, strict=True)
    docs = with_clashing_columns(
        documents(spark, texts, ids), "words", "handle", "hits", "notices", "score"
    )
    scanned = scan_licenses(docs, fit_license_index(docs)).selectExpr(
        "doc_id", "size(notices)", "labels", "score"
    )
    cc_by = (1, 1, ["cc-by"], 1.0)
    assert collect_sorted(scanned) == [
        (None, 0, [], 0.0),
        (None, 1, ["mit"], 1.0),
        (1, 0, [], 0.0),
        cc_by,
        cc_by,
    ]


def test_query_reads_each_text_once(spark, monkeypatch):
    docs, reads = with_read_counter(
        documents(spark, ["MIT License", "no notice", None])
    )
    monkeypatch.setattr(queries, "read_table", lambda *_: docs)
    assert collect_sorted(license_findings(spark, "").select("n_words", "labels")) == [
        (0, ""),
        (2, ""),
        (2, "mit"),
    ]
    assert reads.value == 3


def test_tokenizer_splits_on_non_alphanumeric_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{chr(code)}A{chr(code)}b{chr(code) * 2}" for code in range(256)),
    ]
    expected = [
        (n, re.findall(WORD_PATTERN, (text or "").encode().lower().decode()))
        for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted(
            documents(spark, texts).select("doc_id", tokenize_license_text("text"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "own",
    [
        LicenseTemplate("own", "{{Keep it}} safe"),
        LicenseTemplate("own", "{{Libre été}} Ärger"),
    ],
)
def test_prefilter_does_not_change_index_or_notices(spark, own):
    texts = [
        *EDGE_CASE_TEXTS,
        "KEEP IT safe é",
        "\N{KELVIN SIGN}eep it",
        "keep İt",
        "it, keep",
        "LIBRE été",
    ]
    texts += [
        "libre ÉTÉ ärger",
        "Ärger",
        "MIT LICENSE à",
        "MIT",
        "CC BY",
        "CC BY",
        "by cc",
        GRANT_TEXTS["mit"][:-30],
    ]
    ids = [None if n % 5 == 0 else n // 3 for n in range(len(texts))]
    docs = with_clashing_columns(
        documents(spark, texts, ids), "words", "present", "terms", "n_words"
    )
    templates = [*TEMPLATES, own]
    index = fit_license_index(docs, templates)
    prefiltered = prefilter_texts(docs, templates)
    assert fit_license_index(prefiltered, templates, "terms") == index
    assert collect_sorted(
        scan_licenses(prefiltered, index, n_words="n_words")
    ) == collect_sorted(scan_licenses(docs, index))


def test_prefilter_keeps_only_texts_with_all_key_phrase_words(spark):
    docs = documents(spark, ["The MIT License, xyz", "A license; a LICENSE", None])
    expected = [
        (0, 4, "the mit license", "The MIT License, xyz"),
        (1, 4, "a license", None),
        (2, 0, "", None),
    ]
    assert collect_sorted(prefilter_texts(docs)) == expected


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []
    assert prefilter_texts(documents(spark, [])).collect() == []


@pytest.mark.parametrize("text", ["no key phrase", "{{...}}"])
def test_template_requires_key_phrase(text):
    with pytest.raises(ValueError, match="needs a key phrase"):
        LicenseTemplate("mine", text)
