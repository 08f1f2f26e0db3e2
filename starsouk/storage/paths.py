"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def join_path(base: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def find_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    escaped_dir = re.sub(r"[*?\[\]{}]", r"\\\g<0>", directory)
    file_system, hadoop_path = resolve_path(spark, join_path(escaped_dir, pattern))
    statuses = file_system.globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in statuses)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    file_system, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = resolve_path(spark, f"{path}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path.toString(), path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
