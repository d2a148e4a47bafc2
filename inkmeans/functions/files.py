"""Opening files by the paths that Spark lists, from inside a task."""

from __future__ import annotations


def open_place(path: str):
    """(file system, path in it) for a path such as ``file:/a``, ``hdfs://host/a`` or ``s3a://bucket/a``."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
