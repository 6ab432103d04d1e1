"""Helpers for directory listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the entry names starting with `prefix`, without it. Empty if the folder is missing."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/{prefix}*")
    names = (
        status.getPath().getName() for status in file_system.globStatus(pattern) or ()
    )
    return [name.removeprefix(prefix) for name in names]


def has_entries(spark: SparkSession, folder: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)) > 0
    )


def numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of entries named `<prefix><number>`, in descending order."""
    numeric_suffixes = (
        int(suffix)
        for suffix in list_suffixes(spark, folder, prefix)
        if suffix.isdecimal()
    )
    return sorted(numeric_suffixes, reverse=True)


def get_path_signature(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Return a path's modification time, size in bytes and file count, or None if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    summary = file_system.getContentSummary(hadoop_path)
    return modified_at, summary.getLength(), summary.getFileCount()


def create(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Write a small new file. Fails if the path exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def create_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)
