"""Tests for reports against hand-computed results, using small synthetic inputs with ties, nulls and boundaries."""

import json
from datetime import timedelta
from math import inf, nan

import pytest

from claimsift.queries import corpus, judging, review, runs, vectors, working_set
from claimsift.schemas import EVAL, POOL, TRAIN
from tests.awkward_tables import NEW_YEAR
from tests.helpers import collect_sorted
from tests.literal_tables import claim, queued, reply, score, write_literal_tables

TWO_GREEN_TWO_OTHER = [
    claim(1, 1),
    claim(1, 1),
    claim(2, 1),
    claim(3, 0),
    claim(4, None, nan),
]
IGNORED_SCORES = [
    score(1, None, run=7),
    score(2, nan, run=7),
    score(3, 1.5, run=7),
    score(99, 0.9, run=7),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted(
        query(spark, write_literal_tables(tmp_path, **tables))
    )


def test_threshold_sweep(run):
    scores = [
        score(1, 0.8),
        score(1, 0.8),
        score(2, 0.4),
        score(3, 0.4),
        score(4, 0.0),
        *IGNORED_SCORES,
    ]
    scores += [
        score(3, 1.0, run=2),
        score(4, 0.2, run=2),
        score(1, 0.9, run=2, split=POOL),
    ]
    assert run(
        runs.threshold_sweep, claim_scores=scores, patent_claims=TWO_GREEN_TWO_OTHER
    ) == [
        (1, 0.0, 2, 1, 0, 2 / 3, 1, 4 / 5, True),
        (1, 0.4, 1, 0, 1, 1, 1 / 2, 2 / 3, False),
        (1, 0.8, 0, 0, 2, 0, 0, 0, False),
        (2, 0.2, 0, 1, 0, 0, 0, 0, True),
        (2, 1.0, 0, 0, 0, 0, 0, 0, False),
    ]


def test_errors_by_uncertainty(run):
    scores = [
        score(1, 0.5),
        score(1, 0.5),
        score(2, 0.75),
        score(3, 0.75),
        score(4, 0.0),
        score(1, 1.0, run=2),
    ]
    assert run(
        runs.errors_by_uncertainty,
        claim_scores=scores + IGNORED_SCORES,
        patent_claims=TWO_GREEN_TWO_OTHER,
    ) == [
        (1, 0, 1, 0, 0, 1),
        (1, 5, 2, 1, 1 / 2, 1),
        (1, 9, 1, 1, 1, 1 / 2),
        (2, 0, 1, 0, 0, 0),
    ]


def test_recall_by_flag(run):
    claims = [claim(1, 1, 0.5), claim(2, 1, nan), claim(3, 1, -1.0), claim(4, -1, 2.0)]
    scores = [
        score(1, 0.51),
        score(1, 0.51),
        score(2, 0.5),
        score(3, 0.9),
        score(4, 0.9),
        *IGNORED_SCORES,
    ]
    assert run(runs.recall_by_flag, claim_scores=scores, patent_claims=claims) == [
        (1, "y02a", 2, 1, 1 / 2),
        (1, "y02c", 2, 2, 1),
    ]


def test_metrics_by_applicant(run):
    claims = [
        claim(1, 1),
        claim(2, 1),
        claim(3, 0),
        claim(4, 0, applicant=8),
        claim(5, 1, applicant=9),
    ]
    scores = [
        score(1, 0.9),
        score(1, 0.9),
        score(2, 0.5),
        score(3, 1.0),
        score(4, 0.5),
        *IGNORED_SCORES,
    ]
    assert run(
        runs.metrics_by_applicant, claim_scores=scores, patent_claims=claims
    ) == [
        (1, None, 1, 1, 1, 0, 1 / 2, 1 / 2, 1 / 2),
        (1, 8, 0, 0, 0, 1, 0, 0, 0),
    ]


def test_class_counts_by_applicant(run):
    year_end = NEW_YEAR - timedelta(microseconds=1)
    claims = [claim(1, 1, applicant=8, at=NEW_YEAR)] * 2 + [
        claim(2, 0, applicant=8, at=NEW_YEAR)
    ]
    claims += [
        claim(3, 1, at=NEW_YEAR),
        claim(4, 0, applicant=8, at=year_end),
        claim(5, 1),
    ]
    assert run(corpus.class_counts_by_applicant, patent_claims=claims) == [
        (None, None, 1, 1, 1, 1),
        (None, 2025, 1, 1, 1, 1 / 2),
        (8, 2024, 1, 0, 0, 0),
        (8, 2025, 2, 1, 1 / 2, 1 / 2),
    ]


def test_rationale_citation_check(run):
    claims = [claim(1, 1, text="A SOLAR\r\n panel, Ä")] * 2 + [claim(2, 0)]
    rationales = {
        1: 'Says "solar  Panel", "" and "wind", "solar panel" and "open',
        2: 'Only "ä".',
        3: "No quote.",
    }
    replies = [
        reply(n, 1, rationale=json.dumps(text)) for n, text in rationales.items()
    ] * 2
    replies += [
        reply(4, 2, rationale=json.dumps('"a"')),
        reply(5, 99),
        reply(6, 1, error="timeout"),
    ]
    assert run(
        judging.rationale_citation_check, judge_replies=replies, patent_claims=claims
    ) == [
        (1, 1, 3, 2, True),
        (2, 1, 1, 0, False),
        (3, 1, 0, 0, False),
        (4, 2, 1, 0, False),
    ]


def test_judge_versus_silver(run):
    replies = [
        reply(1, 1, "0"),
        reply(2, 1, "1"),
        reply(3, 1, "0", minute=5, error="timeout"),
    ]
    replies += [
        reply(5, 2, "1"),
        reply(4, 2, "0", minute=1),
        reply(6, 3, "7", confidence="low"),
        reply(7, 99),
    ]
    assert run(
        judging.judge_versus_silver,
        judge_replies=replies,
        patent_claims=TWO_GREEN_TWO_OTHER,
    ) == [
        ("high", 1, 0, 1, 0, 0, 1, 1 / 2, 2 / 3),
        ("low", 0, 0, 0, 0, 1, 0, 0, 0),
    ]


def test_judge_classifier_conflicts(run):
    queue = [queued(1, p_green) for p_green in (0.5, 0.5, 0.51, None, nan, -0.1)] + [
        queued(n, 1.0) for n in (2, 3, 4)
    ]
    replies = [
        reply(1, 1, "0"),
        reply(2, 1, "true"),
        reply(3, 2, "0"),
        reply(4, 3, "0"),
        reply(5, 3, "7", minute=1),
    ]
    assert run(
        judging.judge_classifier_conflicts, review_queue=queue, judge_replies=replies
    ) == [
        (1, 1, 0.5, 0, 1, "high", "fine"),
        (1, 1, 0.5, 0, 1, "high", "fine"),
        (1, 2, 1.0, 1, 0, "high", "fine"),
    ]


def test_judge_failure_report(run):
    queue = [queued(n) for n in (1, 1, 2, 3, 4)] + [queued(4, queue=2)]
    replies = [
        reply(1, 1),
        reply(1, 1),
        reply(2, 1, error="timeout"),
        reply(4, 2, error=""),
        reply(3, 2, minute=1),
    ]
    assert run(
        judging.judge_failure_report,
        review_queue=queue,
        judge_replies=[*replies, reply(5, 3, "1.5")],
    ) == [
        (1, 5, 2, 1, 1, 1, 3 / 5),
        (2, 1, 0, 0, 0, 1, 1),
    ]


def test_attach_latest_results(run):
    scores = [
        score(1, 0.1),
        score(1, 0.2, run=2, split=POOL),
        score(1, nan, run=3, minute=9),
    ]
    scores += [score(2, 0.3, minute=1), score(2, 0.4, run=2), score(99, 0.5)]
    replies = [
        reply(1, 1, "0"),
        reply(2, 1, "7", confidence="low"),
        reply(3, 1, "yes", minute=1),
        reply(4, 3),
    ]
    tables = {
        "claim_scores": scores,
        "judge_replies": replies,
        "patent_claims": TWO_GREEN_TWO_OTHER,
    }
    assert run(judging.attach_latest_results, **tables) == [
        (1, 1, 2, 0.2, 7, "low"),
        (2, 1, 1, 0.3, None, None),
        (3, 0, None, None, 1, "high"),
        (4, 0, None, None, None, None),
    ]


def test_next_review_batch(run):
    scores = [score(n, 0.75, split=POOL) for n in range(10, 120)] + [
        score(1, 0.5, split=POOL),
        score(2, 0.5),
    ]
    scores += [
        score(200, p, run_id, POOL)
        for run_id, p in [(1, 1.0), (2, 0.5), (2, 0.5), (3, nan)]
    ]
    batch = run(
        review.next_review_batch,
        claim_scores=scores,
        review_queue=[queued(1), queued(10)],
    )
    assert batch == [(1, 200, 2, 0.5, 1.0)] + [
        (rank, rank + 9, 1, 0.75, 0.5) for rank in range(2, 101)
    ]


def test_top_uncertain_per_applicant(run):
    claims = (
        [claim(n, 0, applicant=8) for n in range(1, 103)]
        + [claim(200, 0, applicant=9)] * 2
        + [claim(300, 0)]
    )
    scores = [score(n, 0.25, split=POOL) for n in [*range(1, 103), 200, 300, 400]]
    scores += [score(102, 0.5, run=2, split=POOL), score(200, 0.5, run=2, minute=1)]
    assert run(
        review.top_uncertain_per_applicant, claim_scores=scores, patent_claims=claims
    ) == [
        (8, 1, 102, 0.5, 1.0),
        *((8, n + 1, n, 0.25, 0.5) for n in range(1, 100)),
        (9, 1, 200, 0.25, 0.5),
    ]


def test_encoding_backlog(run):
    embeddings = {
        1: [0.0] * 64,
        2: None,
        3: [nan] * 63,
        4: [],
        5: [None] + [1.0] * 63,
        6: [inf] * 64,
        99: [],
    }
    claims = [claim(n, 0, text="text") for n in range(1, 7)] + [claim(7, 0)] * 2
    assert run(
        vectors.encoding_backlog, patent_claims=claims, claim_vectors=embeddings.items()
    ) == [
        (2, "text", "missing"),
        (3, "text", "wrong_width"),
        (4, "text", "wrong_width"),
        (5, "text", "not_finite"),
        (6, "text", "not_finite"),
        (7, "", "missing"),
    ]


def test_preview_training_rows(run):
    rows = [
        (0, "eval", 1, EVAL),
        (-1, "pool", 1, POOL),
        *((n, None, n % 2, TRAIN) for n in (9, 4, 2, 2, 3, 1)),
    ]
    assert run(working_set.preview_training_rows, working_claims=rows) == [
        (n, None, n % 2, TRAIN) for n in (1, 2, 2, 3, 4)
    ]
