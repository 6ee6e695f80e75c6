"""File-system helpers for sinks: existence checks, moves and small writes.

Paths may be local folders or URIs understood by pyarrow's file systems
(``file://``, ``hdfs://``, ``s3://`` ...).  A path without a scheme lies on the
session's default file system, where Spark reads and writes it.  Only metadata operations and
single-file writes go through here; bulk data is always written by Spark
tasks.
"""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def qualified(path: str) -> str:
    """``path`` with the scheme of the session's default file system, unless
    that is the local one or the path names its own."""
    spark = SparkSession.getActiveSession()
    if "://" in path or spark is None:
        return path
    context = spark.sparkContext
    name = context._jvm.org.apache.hadoop.fs.Path(path)
    full = name.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(name).toString()
    return path if full.startswith("file:") else full


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    path = qualified(path)
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def exists(path: str) -> bool:
    filesystem, inner = resolve(path)
    return filesystem.get_file_info(inner).type != pafs.FileType.NotFound


def is_dir(path: str) -> bool:
    filesystem, inner = resolve(path)
    return filesystem.get_file_info(inner).type == pafs.FileType.Directory


def refuse_existing(path: str) -> None:
    """Fail early, before any job runs, when an output location exists."""
    if exists(path):
        raise FileExistsError(f"output location already exists: {path}")


def list_files(folder: str, suffix: str = "") -> list[str]:
    folder = qualified(folder)
    filesystem, inner = resolve(folder)
    infos = filesystem.get_file_info(pafs.FileSelector(inner, recursive=True))
    prefix = folder[: len(folder) - len(inner)] if "://" in folder else ""
    return sorted(prefix + i.path for i in infos if i.type == pafs.FileType.File and i.path.endswith(suffix))


def move(source: str, target: str) -> None:
    """Rename a file (atomic on local and HDFS file systems)."""
    filesystem, src = resolve(source)
    _, dst = resolve(target)
    parent = dst.rsplit("/", 1)[0]
    if parent:
        filesystem.create_dir(parent, recursive=True)
    filesystem.move(src, dst)


def delete_dir(folder: str) -> None:
    """Remove a folder this library created itself in the same run."""
    filesystem, inner = resolve(folder)
    if filesystem.get_file_info(inner).type == pafs.FileType.Directory:
        filesystem.delete_dir(inner)


def write_bytes(path: str, data: bytes) -> None:
    filesystem, inner = resolve(path)
    parent = inner.rsplit("/", 1)[0]
    if parent:
        filesystem.create_dir(parent, recursive=True)
    with filesystem.open_output_stream(inner) as out:
        out.write(data)
