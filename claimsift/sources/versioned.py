"""Versioned tables with atomic commits.

Each change is written to a new Parquet directory and committed by creating a marker file next to it. A job that fails
midway leaves an uncommitted directory, which readers ignore.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsift.runtime.locations import Location, OwnedFolder, PathLike
from claimsift.sources.tables import write_table

_COMMIT_MARKER_PATTERN = re.compile(
    r"(?P<folder>(?P<number>\d+)-(?P<kind>whole|added)-\w+)\.done"
)


class _Version(NamedTuple):
    number: int
    is_whole: bool
    path: str


class VersionedTable:
    """A table in which every overwrite or append creates a numbered version.

    Assumes a single writer at a time, so an instance caches the version listing after its first write.
    """

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self._root = Location(spark, path)
        self._schema: StructType | None = None
        self._known: dict[int, _Version] | None = None
        self._own_folders: dict[int, OwnedFolder] = {}

    def numbers(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return sorted(self._versions())

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the current table, or its state prior to version ``before``. Return ``None`` if there is none."""
        paths = self.parts(before)
        return self.read_parts(paths) if paths else None

    def parts(self, before: int | None = None) -> list[str]:
        """Return the directories that make up the table: the base snapshot, followed by its appends."""
        return [version.path for version in self._live(before)]

    def read_parts(self, paths: Sequence[str]) -> DataFrame:
        reader = self._root.spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        version_no: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the current version.

        The replaced version is retained for active readers. Older versions are deleted if this instance wrote them.
        """
        oldest_retained = min(
            (version.number for version in self._live(version_no)), default=0
        )
        self._commit(df, version_no, "whole", partition_by)
        expired = [number for number in self._own_folders if number < oldest_retained]
        self._known = {
            number: version
            for number, version in self._known.items()
            if number not in expired
        }
        for number in expired:
            self._own_folders.pop(number).remove()

    def append(self, df: DataFrame, version_no: int | None = None) -> DataFrame:
        """Append rows and return them as stored. If ``version_no`` is already committed, return its rows instead."""
        existing = self._versions().get(version_no)
        return (
            self.read_parts([existing.path])
            if existing
            else self._commit(df, version_no, "added", ())
        )

    def _commit(
        self,
        df: DataFrame,
        version_no: int | None,
        kind: str,
        partition_by: Sequence[str],
    ) -> DataFrame:
        versions = self._versions()
        if version_no is None:
            version_no = max(versions, default=-1) + 1
        version_dir = OwnedFolder(self._root, f"{version_no:08d}-{kind}")
        written_df = write_table(df, version_dir, partition_by)
        version_dir.mark_done()
        self._schema = written_df.schema
        self._known = versions | {
            version_no: _Version(version_no, kind == "whole", str(version_dir))
        }
        self._own_folders[version_no] = version_dir
        return written_df

    def _versions(self) -> dict[int, _Version]:
        if self._known is not None:
            return self._known
        root = str(self._root)
        markers = filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, self._root.names("*.done"))
        )
        committed = [
            _Version(int(m["number"]), m["kind"] == "whole", f"{root}/{m['folder']}")
            for m in markers
        ]
        # A step that ran twice leaves two identical versions with the same number, so either can be used.
        return {version.number: version for version in committed}

    def _live(self, before: int | None) -> list[_Version]:
        versions = sorted(
            version
            for version in self._versions().values()
            if before is None or version.number < before
        )
        base_index = max(
            (index for index, version in enumerate(versions) if version.is_whole),
            default=0,
        )
        return versions[base_index:]


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    ``resolve`` deduplicates rows by key, and must give the same result however they are batched or repeated.
    Rewriting the table on every upsert would have quadratic total cost. Each batch is therefore stored as a delta
    and merged on read, and the base and deltas are compacted whenever the table has doubled in size. Compacted
    files are clustered by the column ``cluster_by``, so that a filter on it skips most of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        resolve: Callable[[DataFrame], DataFrame],
        cluster_by: str | None = None,
    ) -> None:
        self._table = VersionedTable(spark, path)
        self._resolve = resolve
        self._cluster_by = cluster_by
        self._size_of = cache(lambda version_path: Location(spark, version_path).size())

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates``: insert new keys and update existing ones."""
        base_size, *delta_sizes = [
            self._size_of(version_path) for version_path in self._table.parts()
        ] or [0]
        if sum(delta_sizes) > base_size:
            compacted_df = self._resolve(self._table.read().unionByName(updates))
            if self._cluster_by:
                compacted_df = compacted_df.repartitionByRange(
                    self._cluster_by
                ).sortWithinPartitions(self._cluster_by)
            self._table.replace(compacted_df)
        else:
            self._table.append(self._resolve(updates))

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame | None:
        """Return one row per key, or ``None`` before the first merge. ``key_filter`` runs before deduplication."""
        paths = self._table.parts()
        if not paths:
            return None
        stored_df = self._table.read_parts(paths)
        filtered_df = key_filter(stored_df) if key_filter else stored_df
        return self._resolve(filtered_df) if len(paths) > 1 else filtered_df
