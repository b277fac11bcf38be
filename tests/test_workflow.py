import os
import subprocess
import sys
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import format_string

import claimsift
from claimsift.cli import main
from claimsift.models.offline import reliable_judge, unreachable_judge, unreliable_judge
from claimsift.plans.judge import JudgeSettings
from claimsift.plans.prepare import PrepareSettings
from claimsift.plans.workflow import STAGES, Workflow
from claimsift.queries.judging import run_all_stages
from claimsift.queries.working_set import prepare_working_set
from claimsift.runtime.locations import Location
from claimsift.schemas import LABEL, POOL, SHEET_COLUMNS, TRAIN
from claimsift.sources.tables import read_table, table_path
from tests.helpers import (
    assert_same_rows,
    row_multiset,
    read_csv_files,
    hashed_vector,
    newton_fit,
    predict_probabilities,
    sql_rows,
)


def dry_run_assessment(text):
    message = f"Claim Text:\n{text or ''}"
    n = len(message)
    if n % 10 < 3:
        return (
            None,
            "low",
            f"Error generating response: {'invalid reply' if n % 10 else 'timeout'}",
        )
    return n % 2, ["low", "medium", "high"][n % 3], message[:40]


@pytest.fixture
def workflow(spark, awkward_tables, tmp_path):
    corpus_path = table_path(awkward_tables, "patent_claims")
    return Workflow(
        spark, corpus_path, tmp_path / "run", JudgeSettings(unreliable_judge)
    )


def test_run_all_stages(spark, tables):
    texts = dict(sql_rows(tables, "SELECT id, text FROM patent_claims"))
    rows = run_all_stages(spark, tables).collect()
    assert Counter(row[:3] for row in rows) == row_multiset(
        prepare_working_set(spark, tables).drop("text")
    )

    train, pool = (
        [row for row in rows if row.split == split] for split in (TRAIN, POOL)
    )
    weights = newton_fit(
        [hashed_vector(texts[row.id]) for row in train], [row[LABEL] for row in train]
    )
    expected = predict_probabilities(
        weights, [hashed_vector(texts[row.id]) for row in pool]
    )
    assert [row.p_green for row in pool] == pytest.approx(expected, abs=1e-5)
    assert {row[3:] for row in rows if row.split != POOL} == {(None,) * 4}

    queued = [row for row in pool if row.llm_confidence]
    margins = sorted(abs(row.p_green - 0.5) for row in pool)
    assert sorted(abs(row.p_green - 0.5) for row in queued) == margins[:100]
    assert [row[4:] for row in queued] == [
        dry_run_assessment(texts[row.id]) for row in queued
    ]


def test_run_interrupted_at_every_stage_matches_uninterrupted_run(
    workflow, tmp_path, monkeypatch
):
    workflow = replace(workflow, judge=JudgeSettings(reliable_judge))
    uninterrupted = replace(
        workflow, folder=tmp_path / "unbroken", log_path=tmp_path / "log"
    )
    assert uninterrupted.run() == list(STAGES)

    original_write_note = Location.write_note
    stages_to_fail = list(STAGES)

    def fail_once_before_stage_commit(location, text):
        if stages_to_fail and str(location).endswith(stages_to_fail[0]):
            raise InterruptedError(stages_to_fail.pop(0))
        original_write_note(location, text)

    monkeypatch.setattr(Location, "write_note", fail_once_before_stage_commit)
    interrupted = replace(workflow, log_path=tmp_path / "log")
    for stage in STAGES:
        with pytest.raises(InterruptedError, match=stage):
            interrupted.run()
    assert [interrupted.run(), interrupted.run()] == [["judge"], []]
    assert_same_rows(
        interrupted.outcomes().collect(),
        uninterrupted.outcomes().collect(),
        tolerance=1e-6,
    )
    assert [len(file) for file in read_csv_files(tmp_path / "log")] == [2, 2]


def test_rerun_after_outage_backfills_sheet_without_refit_or_duplicate_log_record(
    workflow, tmp_path
):
    offline, recovered = (
        replace(workflow, judge=JudgeSettings(c, name="same"))
        for c in (unreachable_judge, reliable_judge)
    )
    assert offline.run() == list(STAGES)
    [[_, *failed_rows]] = read_csv_files(tmp_path / "run" / "sheet")
    assert {row[6] for row in failed_rows} == {
        "Error generating response: connection refused"
    }
    assert [recovered.run(), recovered.run(), workflow.run(), recovered.run()] == [
        ["judge"],
        [],
        ["judge"],
        ["judge"],
    ]
    [[_, *backfilled_rows]] = read_csv_files(tmp_path / "run" / "sheet")
    assert [row[6] for row in backfilled_rows] == ["resumed"] * len(failed_rows)
    assert [
        len(file) for file in read_csv_files(tmp_path / "run" / "evaluation_log")
    ] == [2]


def test_stages_run_only_in_order_and_with_the_same_settings(workflow):
    with pytest.raises(ValueError, match="prepare has not finished"):
        workflow.run("triage")
    with pytest.raises(ValueError, match="no stage 'review'"):
        workflow.run("review")
    with pytest.raises(ValueError, match="needs a client"):
        replace(workflow, judge=None).run()
    assert workflow.run("prepare") == ["prepare"]
    with pytest.raises(ValueError, match="other settings"):
        replace(workflow, prepare=PrepareSettings(seed=1)).run()


def test_cli_commands_run_end_to_end_with_string_ids(spark, awkward_tables, tmp_path):
    corpus = read_table(spark, awkward_tables, "patent_claims").withColumnRenamed(
        "y02a", "Y02A"
    )
    corpus.withColumn("id", format_string("00%d", "id")).write.parquet(
        str(tmp_path / "corpus")
    )

    def run_cli(command, *options, **paths):
        main(
            [
                command,
                *options,
                *(
                    f"--{name.replace('_', '-')}={tmp_path / path}"
                    for name, path in paths.items()
                ),
            ]
        )

    run_cli(
        "prepare",
        "--flag-prefix=Y02",
        "--class-size=40",
        corpus="corpus",
        output="working",
    )
    run_cli("extend-pool", "--flag-prefix=Y02", corpus="corpus", working_set="working")
    run_cli("relabel", "--flag-prefix=Y02", corpus="corpus", working_set="working")
    run_cli(
        "triage",
        "--encoder=hashing:32",
        "--queue-size=5",
        working_set="working",
        log="log",
        queue="queue",
    )
    run_cli(
        "judge",
        "--dry-run",
        "--id-type=string",
        queue="queue",
        sheet="sheet",
        replies="replies",
    )
    run_cli(
        "judge",
        "--id-type=string",
        queue="queue",
        sheet="from_recorded",
        replies="replies",
    )
    [[header, *rows]] = read_csv_files(tmp_path / "sheet")
    assert tuple(header) == SHEET_COLUMNS
    assert [row[0][:2] for row in rows] == ["00"] * 5
    assert read_csv_files(tmp_path / "from_recorded") == read_csv_files(
        tmp_path / "sheet"
    )
    with pytest.raises(SystemExit, match="no flag column"):
        run_cli("prepare", "--flag-prefix=Z", corpus="corpus", output="working")
    with pytest.raises(SystemExit, match="try --flag-prefix f02"):
        run_cli("prepare", "--flag-prefix=F02", corpus="corpus", output="working")
    with pytest.raises(
        SystemExit, match="different rows are equal in the key .* --key"
    ):
        run_cli("prepare", "--key=applicant_id", corpus="corpus", output="working")


def test_executors_do_not_require_package_to_be_installed(awkward_tables, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(claimsift.__file__).parents[1])!r})
from claimsift.cli import main
main(["encode", "--corpus", {table_path(awkward_tables, "patent_claims")!r}, "--vectors", "vectors"])
main(["query", "judge_with_client", "--tables", {awkward_tables!r}])
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    process = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert process.returncode == 0, process.stderr
    assert "Claim Text" in process.stdout


def test_corpus_change_invalidates_completed_stages(
    spark, workflow, awkward_tables, tmp_path
):
    claims = read_table(spark, awkward_tables, "patent_claims")
    corpus_path = tmp_path / "corpus"

    def append_claims(condition):
        claims.where(condition).write.mode("append").partitionBy(
            "source_split"
        ).parquet(str(corpus_path))

    workflow = replace(
        workflow, corpus_path=corpus_path, judge=JudgeSettings(reliable_judge)
    )
    append_claims("source_split = 'train' AND id % 4 > 0")
    assert workflow.run() == list(STAGES)
    append_claims("source_split = 'test'")
    assert workflow.run() == []
    append_claims("source_split = 'train' AND id % 4 = 0")
    with pytest.raises(
        ValueError, match="corpus has changed from 1 files .* to 2 files"
    ):
        workflow.run()
    assert replace(workflow, refresh=True).run("prepare") == ["prepare"]
    with pytest.raises(ValueError, match="triage has not finished"):
        workflow.outcomes()
    assert workflow.run() == ["triage", "judge"]
    expected = prepare_working_set(spark, awkward_tables).drop("text")
    assert row_multiset(workflow.outcomes().select(*expected.columns)) == row_multiset(
        expected
    )
    assert len(read_csv_files(tmp_path / "run" / "evaluation_log")) == 2
    corpus_path.rename(tmp_path / "archived")
    assert workflow.run() == []
