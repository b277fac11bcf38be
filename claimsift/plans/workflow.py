"""Run the prepare, triage and judge stages as a restartable workflow in a single folder."""

from __future__ import annotations

import hashlib
import logging
import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimsift.operators.copies import (
    COPY_NO,
    N_COPIES,
    deduplicate_with_counts,
    expand_copies,
)
from claimsift.operators.joins import broadcast_if_small
from claimsift.operators.working_set import tag_split
from claimsift.plans.judge import ClientAnswers, JudgeSettings, SheetSummary, run_judge
from claimsift.plans.prepare import (
    DEFAULT_PREPARE_SETTINGS,
    PrepareSettings,
    run_prepare,
)
from claimsift.plans.triage import DEFAULT_TRIAGE_SETTINGS, TriageSettings, run_triage
from claimsift.runtime.locations import Location, PathLike
from claimsift.schemas import ASSESSMENT_COLUMNS, LABEL, POOL, sheet_schema
from claimsift.sources.corpus import corpus_snapshot, read_corpus
from claimsift.sources.review_csv import read_review_csv
from claimsift.sources.working_set import read_working_set

log = logging.getLogger(__name__)

STAGES = ("prepare", "triage", "judge")


@dataclass(frozen=True)
class Workflow:
    """A pipeline run from corpus to review sheet. Each stage reads the previous stage's output under ``folder``.

    Each stage writes a completion marker after all its output. A restart skips completed stages and reruns the rest,
    reusing cached judge replies. The judge stage also reruns if calls failed, or if the judge has changed or declares
    no identity. If an outage leaves rows unjudged, the run raises ``UnfinishedRun``. ``log_path`` lets several
    runs share a log; each run appends one record, regardless of restarts.

    The markers record a snapshot of the input corpus files. If those files have changed, a restart fails to avoid
    overwriting a sheet under review. With ``refresh``, it reruns all stages instead, still reusing cached replies.
    With ``keep_edits``, annotator edits are preserved when the judge stage rewrites the sheet.
    """

    spark: SparkSession
    corpus_path: PathLike
    folder: PathLike
    judge: JudgeSettings | None = None
    prepare: PrepareSettings = DEFAULT_PREPARE_SETTINGS
    triage: TriageSettings = DEFAULT_TRIAGE_SETTINGS
    source_split: str | None = "train"
    corpus_format: str = "parquet"
    log_path: PathLike | None = None
    refresh: bool = False
    keep_edits: bool = False

    def run(self, stage: str | None = None) -> list[str]:
        """Run all stages, or only ``stage``, and return the names of those that were not skipped."""
        if stage not in (None, *STAGES):
            raise ValueError(
                f"there is no stage {stage!r}; the stages are {', '.join(STAGES)}"
            )
        selected_stages = STAGES if stage is None else (stage,)
        if "judge" in selected_stages and self.judge is None:
            raise ValueError("the judge stage needs a client")
        if "prepare" in selected_stages:
            self._take_snapshot()
        return [name for name in selected_stages if self._run_unless_finished(name)]

    def outcomes(self) -> DataFrame:
        """Return each sampled row with its split, ``p_green`` for pool rows and the assessment for queued rows."""
        self._require_finished(STAGES)
        working_set = self._working_set().select("id", LABEL, "split")
        pool = self.spark.read.parquet(str(self._path("pool_scores"))).select(
            "id", LABEL, "p_green"
        )
        sheet = read_review_csv(
            self.spark,
            self._path("sheet"),
            sheet_schema(working_set.schema["id"].dataType),
        )
        judged = sheet.select(
            col("doc_id").alias("id"), "p_green", *ASSESSMENT_COLUMNS
        ).fillna("", "llm_rationale")

        # The queue limit may split a group of duplicates, so assign the assessment only to as many as were queued.
        queued = deduplicate_with_counts(judged, ["id", "p_green"]).withColumnRenamed(
            N_COPIES, "n_queued"
        )
        was_queued = col(COPY_NO) < col("n_queued")
        pool_outcomes = (
            deduplicate_with_counts(pool, pool.columns)
            .join(
                broadcast_if_small(queued, self.triage.queue_size),
                ["id", "p_green"],
                "left",
            )
            .transform(expand_copies)
            .select(
                *pool.columns,
                *(
                    when(was_queued, col(name)).alias(name)
                    for name in ASSESSMENT_COLUMNS
                ),
            )
        )
        non_pool_rows = working_set.where(col("split") != POOL)
        return non_pool_rows.unionByName(
            tag_split(pool_outcomes, POOL), allowMissingColumns=True
        )

    def _prepare(self) -> None:
        corpus = read_corpus(
            self.spark, self.corpus_path, self.source_split, self.corpus_format
        )
        run_prepare(corpus, self._path("working_set"), self.prepare)

    def _triage(self) -> None:
        run_id_marker = self._note("run_id")
        if not run_id_marker.exists():
            run_id_marker.write_note(uuid4().hex)
        run_triage(
            self.spark,
            self._path("working_set"),
            self.log_path or self._path("evaluation_log"),
            self._path("queue"),
            self.triage,
            log_entry=f"{run_id_marker.read_note()}-{_digest((self.triage, self._snapshot()))}",
            scores_path=self._path("pool_scores"),
        )

    def _judge(self) -> SheetSummary:
        reply_source = ClientAnswers(
            self.judge, self._path("replies"), most_rows=self.triage.queue_size
        )
        id_type = self._working_set().schema["id"].dataType
        queue_path = self._path("queue")
        sheet_path = self._path("sheet")
        return run_judge(
            self.spark,
            queue_path,
            sheet_path,
            reply_source,
            id_type,
            keep_edits=self.keep_edits,
        )

    def _take_snapshot(self) -> None:
        """Record a snapshot of the corpus files. A corpus deleted after the prepare stage is treated as unchanged."""
        is_prepared = self._finished_with("prepare") is not None
        if is_prepared and not Location(self.spark, self.corpus_path).matches_any():
            return
        previous = self._snapshot()
        current = corpus_snapshot(self.spark, self.corpus_path, self.source_split)
        if current == previous:
            return
        if is_prepared and not self.refresh:
            change = f"from {previous or 'unknown files'} to {current}"
            raise ValueError(
                f"the corpus has changed {change}; refresh this run or use a new folder"
            )
        self._note("corpus").write_note(current)

    def _run_unless_finished(self, stage: str) -> bool:
        saved_state = self._finished_with(stage)
        fingerprint = self._fingerprint(stage)
        if saved_state == fingerprint:
            log.info("Skipping %s, which is finished", stage)
            return False
        if saved_state is not None and stage != "judge":
            raise ValueError(
                f"{stage} was finished with other settings, so this run needs a new folder"
            )
        self._require_finished(STAGES[: STAGES.index(stage)])
        summary = {
            "prepare": self._prepare,
            "triage": self._triage,
            "judge": self._judge,
        }[stage]()
        state = (
            f"{summary.n_failed} rows wait for another call"
            if summary and summary.n_failed
            else fingerprint
        )
        self._note(stage).write_note(f"{state}\n{self._snapshot()}")
        if summary:
            summary.require_finished()
        return True

    def _require_finished(self, stages: tuple[str, ...]) -> None:
        for stage in stages:
            if self._finished_with(stage) is None:
                raise ValueError(f"the stage {stage} has not finished in {self.folder}")

    def _finished_with(self, stage: str) -> str | None:
        """Return the state in the stage's marker, or None if the marker is missing or for another corpus snapshot."""
        marker = self._note(stage)
        if not marker.exists():
            return None
        state, _, snapshot = marker.read_note().partition("\n")
        return state if snapshot == self._snapshot() else None

    def _snapshot(self) -> str:
        marker = self._note("corpus")
        return marker.read_note() if marker.exists() else ""

    def _fingerprint(self, stage: str) -> str:
        """Return a hash of the settings that determine a stage's output."""
        if stage == "prepare":
            return _digest((str(self.corpus_path), self.source_split, self.prepare))
        if stage == "triage":
            return _digest(self.triage)
        return _digest(
            (self.judge.identity or uuid4(), self.judge.prompt, self.judge.attempts)
        )

    def _working_set(self) -> DataFrame:
        return read_working_set(self.spark, self._path("working_set"))

    def _path(self, name: str) -> Location:
        return Location(self.spark, self.folder) / name

    def _note(self, name: str) -> Location:
        """Return a marker's location. The judge marker is stored with the sheets so overwriting them removes it."""
        return (
            self._path("sheet") / "_judge"
            if name == "judge"
            else self._path("_stages") / name
        )


def _digest(settings: object) -> str:
    """Hash the repr of ``settings``, excluding memory addresses because they change between restarts."""
    return hashlib.sha256(
        re.sub(r" at 0x\w+", "", repr(settings)).encode()
    ).hexdigest()[:16]
