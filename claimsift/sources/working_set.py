"""Read and write the working set, stored as Parquet partitioned by split so that each split can be read separately.

Updates and appends modify the dataset in place, so any Parquet reader sees the current rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators.working_set import filter_split
from claimsift.runtime.locations import Location, OwnedFolder, PathLike
from claimsift.runtime.workspace import stored
from claimsift.schemas import LABEL, require_columns
from claimsift.sources.tables import write_table

WORKING_SET_COLUMNS = ("id", "text", LABEL, "split")

_REVISION, _MOVES = "_revision", "_moves"


def write_working_set(df: DataFrame, path: PathLike) -> DataFrame:
    """Overwrite the working set with all rows and columns of ``df``, and return the data read back from ``path``."""
    return write_table(
        require_columns(df, WORKING_SET_COLUMNS, "the working set"), path, ["split"]
    )


def read_working_set(
    spark: SparkSession, path: PathLike, split: str | None = None
) -> DataFrame:
    """Read the working set, optionally filtered to one split."""
    working_df = spark.read.parquet(
        str(_complete_pending_revisions(Location(spark, path)))
    )
    require_columns(working_df, WORKING_SET_COLUMNS, "the working set")
    return working_df if split is None else filter_split(working_df, split)


def revise_working_set(
    path: PathLike, files_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite selected files of a working set by applying ``transform`` to their rows. Other files are unchanged.

    ``files_df`` holds the ``source_file`` of the rows to update. New files are staged in a hidden folder, so a failure
    during staging leaves the dataset unchanged. A manifest then records the renames that commit them. If the commit is
    interrupted, the next function in this module to open the dataset completes it. Replaced files are archived in
    ``<path>.previous-<n>``.
    """
    spark = files_df.sparkSession
    target = _complete_pending_revisions(Location(spark, path))
    file_paths = [file_path for (file_path,) in files_df.distinct().collect()]
    if not file_paths:
        return
    if not target.is_folder():
        raise ValueError(
            f"{path} is a single file; save it with write_working_set before revising it"
        )
    schema = read_working_set(spark, path).schema
    revised_df = transform(
        spark.read.schema(schema).option("basePath", str(target)).parquet(*file_paths)
    ).to(schema)
    staging_dir = OwnedFolder(target, _REVISION)
    try:
        revised_df.write.mode("append").partitionBy(_layout(target)).parquet(
            str(staging_dir)
        )
    except BaseException:
        staging_dir.remove()
        raise
    archive_names = (f"{target.name}.previous-{number}" for number in count())
    archive_name = next(
        name for name in archive_names if not (target.parent / name).exists()
    )
    old_files = [
        "/".join(file_path.split("/")[-1 - len(_layout(target)) :])
        for file_path in file_paths
    ]
    (staging_dir / _MOVES).write_note(
        json.dumps({"archive": archive_name, "old": old_files})
    )
    _complete_pending_revisions(target)
    staging_dir.remove()


def add_to_working_set(df: DataFrame, path: PathLike) -> DataFrame:
    """Append rows as new files in the existing partition layout and return them. Existing files are unchanged."""
    target = _complete_pending_revisions(Location(df.sparkSession, path))
    added_df = stored(require_columns(df, WORKING_SET_COLUMNS, "the added rows"))
    added_df.write.mode("append").partitionBy(_layout(target)).parquet(str(target))
    return added_df


def _layout(target: Location) -> list[str]:
    return ["split"] if target.count("split=*") else []


def _complete_pending_revisions(target: Location) -> Location:
    """Complete the pending renames of every staged revision that has a manifest, and return ``target``."""
    for staging_dir in (target / name for name in target.names(f"{_REVISION}-*")):
        if not (staging_dir / _MOVES).exists():
            continue
        manifest = json.loads((staging_dir / _MOVES).read_note())
        archive_dir = target.parent / manifest["archive"]
        folders = [".", *staging_dir.names("split=*")]
        new_files = [
            f"{folder}/{name}"
            for folder in folders
            for name in (staging_dir / folder).names("part-*")
        ]
        _move_remaining(manifest["old"], target, archive_dir)
        _move_remaining(new_files, staging_dir, target)
        (staging_dir / _MOVES).move_to(archive_dir / _MOVES)
    return target


def _move_remaining(
    relative_paths: list[str], source: Location, destination: Location
) -> None:
    for folder in {path.rpartition("/")[0] for path in relative_paths}:
        (destination / folder).make_folder()
    for path in relative_paths:
        if (file := source / path).exists():
            file.move_to(destination / path)
