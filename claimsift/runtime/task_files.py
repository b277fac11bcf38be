"""File access from Python tasks via PyArrow file systems: mounted folders, HDFS, S3, GCS and Azure."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    root, path = re.fullmatch(
        r"(?s)([^/]*//[^/]*)(.*)", re.sub("^s3[an]:", "s3:", uri)
    ).groups()
    fs, base_path = FileSystem.from_uri(f"{root}/")
    return fs, base_path.rstrip("/") + path
