"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a regular file."""
    file_system, path = resolve_path(spark, location)
    return file_system.isFile(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, including the scheme, for use outside Spark."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def to_pyarrow_uri(spark: SparkSession, location: str) -> str:
    """Return a PyArrow-compatible URI for Python code running on executors."""
    return qualify_uri(spark, location).replace("s3a://", "s3://")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = resolve_path(spark, folder)
    file_system.mkdirs(path)


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """List non-hidden names directly under a directory, unordered; empty if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    names = (entry.getPath().getName() for entry in entries)
    return (name for name in names if not name.startswith((".", "_")))


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of non-empty files matching a glob pattern, including hidden files."""
    file_system, path = resolve_path(spark, pattern)
    entries = file_system.globStatus(path) or []
    return [
        entry.getPath().getName()
        for entry in entries
        if entry.isFile() and entry.getLen()
    ]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within a file system. The target must not exist."""
    file_system, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(target)


def count_and_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``location``."""
    file_system, path = resolve_path(spark, location)
    if not file_system.exists(path):
        return 0, 0
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file via a temporary path so readers never see partial content.

    Raise `FileExistsError` if the target already exists.
    """
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    rename(spark, temp_path, f"{folder}/{name}")


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
