"""Run a document pipeline that writes each stage's output once and resumes from the last checkpoint on restart."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimsift.runtime.locations import Location, OwnedFolder, PathLike
from claimsift.runtime.workspace import shuffle_cleanup
from claimsift.sources.snapshots import file_snapshot
from claimsift.sources.tables import read_table, table_path, write_table

log = logging.getLogger(__name__)

# Takes the session, the previous stage's output documents, and the directory containing the standard tables.
type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

OUTPUT_TABLE = "corpus"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    tables_dir: str,
    input_tables: Sequence[str],
    output_dir: PathLike,
) -> DataFrame:
    """Run the stages on the first of ``input_tables`` and return the final output from ``<output_dir>/corpus``.

    Each stage reads the previous stage's output from Parquet. A progress file in ``output_dir`` records the last
    completed stage, and a restart resumes after it. If the input files or stage names have changed, all stages rerun.
    Intermediate output is deleted once the next stage completes, unless it was written by an earlier run.
    """
    root = Location(spark, output_dir)
    snapshot = file_snapshot(
        spark, [table_path(tables_dir, name) for name in input_tables]
    )
    fingerprint = {"inputs": snapshot, "stages": [name for name, _ in stages]}
    progress_file = root / "_progress"
    progress = json.loads(progress_file.read_note()) if progress_file.exists() else {}
    n_finished = progress["n_finished"] if progress.get("basis") == fingerprint else 0
    docs = (
        spark.read.parquet(str(root / progress["result"]))
        if n_finished
        else read_table(spark, tables_dir, input_tables[0])
    )

    previous_path = None
    for stage_number, (name, stage) in enumerate(
        stages[n_finished:], start=n_finished + 1
    ):
        log.info("Stage %d of %d: %s", stage_number, len(stages), name)
        output_df = stage(spark, docs, tables_dir)
        output_path = (
            root / OUTPUT_TABLE
            if stage_number == len(stages)
            else OwnedFolder(root, name)
        )
        with shuffle_cleanup(spark):
            docs = write_table(output_df, output_path)
        progress_file.write_note(
            json.dumps(
                {
                    "basis": fingerprint,
                    "n_finished": stage_number,
                    "result": output_path.name,
                }
            )
        )
        if previous_path:
            previous_path.remove()
        previous_path = output_path
    return docs
