"""Directory listings and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

type PathLike = str | os.PathLike[str] | Location

# Locks are held for under a second, so a lock this old was left behind by a crashed writer.
STALE_LOCK_SECONDS = 120

# These stores create or replace a file atomically on close, but implement rename as a copy.
_OBJECT_STORES = ("s3", "s3a", "gs", "oss")


class Location:
    """A path on HDFS, an object store or local disk. Handles listings and small text files only, never table data."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self.spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches_any(self) -> bool:
        """Like ``exists``, but the path may be a glob pattern."""
        return bool(self._fs.globStatus(self._path))

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def count(self, pattern: str = "*") -> int:
        """Count the direct children matching a glob pattern without fetching their names from the JVM."""
        return len(self._entries(pattern))

    def first(self, pattern: str) -> str | None:
        """Return the name of one entry matching a glob pattern, or None if nothing matches."""
        entries = self._entries(pattern)
        return entries[0].getPath().getName() if len(entries) else None

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern, fetched from the JVM in a single call."""
        entries = self._entries(pattern)
        if not len(entries):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        # Names can contain commas but not slashes, so the parent path is a safe delimiter.
        folder = paths[0].getParent().toString().rstrip("/")
        return sorted(f",{joined_paths}".split(f",{folder}/")[1:])

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_note(self) -> str:
        stream = self._plain_files().open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        """Atomically create or replace a small text file, so readers never see a partial write."""
        fs = self._plain_files()
        has_atomic_put = fs.getUri().getScheme() in _OBJECT_STORES
        write_path = (
            self._path if has_atomic_put else self._path.suffix(f".{uuid4().hex}.draft")
        )
        stream = fs.create(write_path, has_atomic_put)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not has_atomic_put and not fs.rename(write_path, self._path):
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            self._java("org.apache.hadoop.fs.FileUtil").rename(
                fs, write_path, self._path, rename_options
            )

    def change_note(self, transform: Callable[[str], str]) -> None:
        """Rewrite a small text file by applying ``transform``. This avoids append, which object stores do not support.

        A sibling lock file serializes writers. If a process that ignores the lock, such as an editor, modifies the file
        while ``transform`` runs, the transform is retried on the new contents.
        """
        with self._locked():
            previous = None
            while (current := self.read_note()) != previous:
                previous, updated = current, transform(current)
            self.write_note(updated)

    @contextmanager
    def _locked(self) -> Iterator[None]:
        """Acquire the first non-stale lock ``<name>.lock-<n>``. Other writers' stale locks are skipped, never deleted."""
        lock_index = 0
        deadline = time.monotonic() + 2 * STALE_LOCK_SECONDS
        while not self._create_if_absent(
            lock := self._path.suffix(f".lock-{lock_index}")
        ):
            if time.monotonic() > deadline:
                raise TimeoutError(f"another writer keeps {lock.toString()}")
            with suppress(Py4JJavaError):
                lock_index += (
                    time.time()
                    - self._fs.getFileStatus(lock).getModificationTime() / 1_000
                    > STALE_LOCK_SECONDS
                )
            time.sleep(0.05)
        try:
            yield
        finally:
            self._plain_files().delete(lock, False)

    def _create_if_absent(self, path) -> bool:
        if self._is_local():
            # Hadoop's check-then-create is not atomic on the local file system.
            return self._plain_files().pathToFile(path).createNewFile()
        try:
            self._fs.create(path, False).close()
        except Py4JJavaError as error:
            if "Already" not in error.java_exception.toString():
                raise
            return False
        return True

    def _plain_files(self):
        """Return the file system without checksum files, which would make a manually edited file unreadable."""
        return (
            self._fs.getLocal(self._fs.getConf()).getRaw()
            if self._is_local()
            else self._fs
        )

    def _is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def _entries(self, pattern: str) -> Sequence:
        if not self.is_folder():
            return ()
        return self._fs.listStatus(
            self._path, self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        )

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class OwnedFolder(Location):
    """A new, uniquely named folder. Only these can be removed, so data created by others is never deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def mark_done(self) -> None:
        """Create an empty sibling marker ``<name>.done``, so a single listing shows which folders are complete."""
        self._fs.create(self._path.suffix(".done"), False).close()

    def remove(self) -> None:
        self._fs.delete(self._path.suffix(".done"), False)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
