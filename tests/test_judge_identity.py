"""Tests that cached replies are isolated by judge identity. All models, URLs and replies are synthetic."""

import functools
from uuid import uuid4

import pytest

from claimsift.cli import main
from claimsift.models.clients import ChatEndpointClient, NamedClient, judge_identity
from claimsift.models.offline import LengthJudge, reliable_judge
from claimsift.operators.judging import JudgePrompt
from claimsift.plans.judge import ClientAnswers, JudgeSettings, RecordedReplySource
from claimsift.plans.judge_comparison import run_compare_judges
from claimsift.queries.judging_sql import COMPARE_JUDGES
from claimsift.schemas import QUEUE_COLUMNS
from claimsift.sources.review_csv import write_review_csv
from claimsift.sources.tables import read_table
from tests.awkward_tables import reply_text
from tests.helpers import assert_matches_sql, collect_sorted, sql_rows


@pytest.fixture
def claim(spark):
    return spark.sql("SELECT 1L AS doc_id, 'A pump.' AS text")


@pytest.fixture
def queue(spark, awkward_tables):
    return read_table(spark, awkward_tables, "review_queue")


def echo_the_model(url, body, headers, timeout):
    return body and {
        "choices": [
            {"message": {"content": reply_text(rationale=f'"{body["model"]}"')}}
        ]
    }


def configured_by_a_dict(model):
    settings = {"model": model}
    return lambda request: reply_text(rationale=f'"{settings["model"]}"')


def behind_a_wrapper(model):
    client = ChatEndpointClient("http://judge.example", model, send=echo_the_model)
    return lambda request: client(request)


@pytest.mark.parametrize("make_client", [configured_by_a_dict, behind_a_wrapper])
def test_clients_without_identity_do_not_share_cached_replies(
    claim, tmp_path, caplog, make_client
):
    for model in ("small", "large"):
        assert (
            ClientAnswers(JudgeSettings(make_client(model)), tmp_path, 1)(claim)
            .first()
            .llm_rationale
            == model
        )
    assert "declares no identity" in caplog.text


def test_client_without_identity_does_not_reuse_its_own_replies(claim, tmp_path):
    settings = {}
    reply_source = ClientAnswers(
        JudgeSettings(lambda request: reply_text(rationale=f'"{settings["model"]}"')),
        tmp_path,
        1,
    )
    for model in ("small", "large"):
        settings["model"] = model
        assert reply_source(claim).first().llm_rationale == model


def test_judge_identity_requires_explicit_declaration():
    endpoints = [
        ChatEndpointClient(f"http://{host}.example", model)
        for host in "ab"
        for model in ("small", "large")
    ]
    declared = [
        reliable_judge,
        LengthJudge(),
        LengthJudge(3),
        NamedClient("mine", behind_a_wrapper("small")),
        *endpoints,
    ]
    assert len(set(map(judge_identity, declared)) - {None}) == len(declared)
    decorated = functools.wraps(reliable_judge)(lambda request: "something else")
    undeclared = [
        configured_by_a_dict("small"),
        functools.partial(endpoints[0]),
        decorated,
        NamedClient("", print),
    ]
    assert set(map(judge_identity, undeclared)) == {None}
    assert JudgeSettings(reliable_judge, name="renamed").identity == "renamed"


def test_comparison_rerun_retries_only_failed_calls_regardless_of_judge_order(
    spark, queue, awkward_tables, tmp_path
):
    calls_dir = tmp_path / "calls"
    replies_dir = tmp_path / "replies"
    calls_dir.mkdir()

    def make_tracked_judge(client):
        def call_and_record(request):
            reply = client(request)
            (calls_dir / uuid4().hex).touch()
            return reply

        return JudgeSettings(
            NamedClient(client.identity, call_and_record), concurrency=2
        )

    first = make_tracked_judge(LengthJudge())
    second = make_tracked_judge(LengthJudge(3))
    claims = queue.select("queue_id", "doc_id", "text")
    swapped = run_compare_judges(
        claims, second, first, replies_dir, tmp_path / "swapped"
    )
    successful_calls = set(calls_dir.iterdir())
    comparison = run_compare_judges(
        claims, first, second, replies_dir, tmp_path / "verdicts"
    )
    assert successful_calls and set(calls_dir.iterdir()) == successful_calls
    assert_matches_sql(comparison.rows, awkward_tables, COMPARE_JUDGES)
    expected = dict(
        sql_rows(
            awkward_tables,
            f"SELECT outcome, count(*) FROM ({COMPARE_JUDGES}) GROUP BY outcome",
        )
    )
    assert comparison.rows_per_outcome == swapped.rows_per_outcome == expected

    saved_replies = spark.read.parquet(str(replies_dir))
    assert collect_sorted(saved_replies.select("judge").distinct()) == [
        (first.identity,),
        (second.identity,),
    ]
    for judge, expected_error in [
        (None, "several judges"),
        ("a third", "no reply is from"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            RecordedReplySource(saved_replies, judge)(queue)


def test_comparison_requires_declared_identities_and_distinct_judges_or_prompts(
    claim, tmp_path
):
    prompt_length_client = NamedClient(
        "mine", lambda request: reply_text(str(len(request.messages[0]["content"])))
    )
    short_prompt_judge, long_prompt_judge = (
        JudgeSettings(prompt_length_client, JudgePrompt(system)) for system in ("", "x")
    )
    paths = tmp_path / "replies", tmp_path / "verdicts"
    for second, expected_error in [
        (JudgeSettings(behind_a_wrapper("small")), "declared identity"),
        (short_prompt_judge, "same prompt"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            run_compare_judges(claim, short_prompt_judge, second, *paths)
    assert collect_sorted(
        run_compare_judges(claim, short_prompt_judge, long_prompt_judge, *paths).rows
    ) == [(1, 0, "high", 1, "high", "disagree")]
    assert set(
        run_compare_judges(
            claim.limit(0), short_prompt_judge, long_prompt_judge, *paths
        ).rows_per_outcome.values()
    ) == {0}


def test_compare_judges_command_on_queue_files_matches_sql(
    spark, queue, awkward_tables, tmp_path
):
    write_review_csv(
        queue.select("queue_id", *QUEUE_COLUMNS), tmp_path / "queue", per="queue_id"
    )
    main(
        [
            "compare-judges",
            "--dry-run",
            *(f"--{name}={tmp_path / name}" for name in ("queue", "replies", "output")),
        ]
    )
    verdicts = spark.read.parquet(str(tmp_path / "output")).drop(*QUEUE_COLUMNS[1:])
    assert_matches_sql(verdicts, awkward_tables, COMPARE_JUDGES)
