"""Directory and JSON metadata helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, as Spark's readers would resolve it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def copy_directory(spark: SparkSession, source: str, destination: str) -> None:
    """Copy a small directory, such as a saved model. The destination must not exist."""
    if exists(spark, destination):
        raise FileExistsError(f"{destination} already exists")
    copy_args = *_resolve_hadoop_path(spark, source), *_resolve_hadoop_path(
        spark, destination
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def write_note(spark: SparkSession, path: str, content: Mapping) -> None:
    """Atomically create a small JSON metadata file by writing and renaming a temporary file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON metadata file written by ``write_note``, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
