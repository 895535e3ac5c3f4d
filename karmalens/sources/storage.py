"""Hadoop FileSystem helpers for directory listings, renames and small JSON files."""

import json
import posixpath
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto a directory path or URI."""
    return posixpath.join(folder, *names)


def generate_unique_name(stem: str) -> str:
    """Return a unique file name by appending a UUID to ``stem``."""
    return f"{stem}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_temp_dir(spark: SparkSession, parent: str, stem: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted on application exit."""
    path = join(parent, generate_unique_name(stem))
    make_dir(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def get_base_dir(spark: SparkSession, pattern: str) -> str:
    """Return the nearest directory at or above a path or glob, without the URI scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not fs.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toUri().getPath()


def get_dir_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"cannot rename {source} to {target}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    temp_path = join(posixpath.dirname(path), generate_unique_name("_draft"))
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
