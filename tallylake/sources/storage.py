"""Hadoop FileSystem helpers that work on any storage Spark is configured for."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern, in descending name order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or ())
    )


def find_last_path(spark: SparkSession, pattern: str) -> str | None:
    return next(glob_paths(spark, pattern), None)


def find_parquet_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any one Parquet file in ``directory``, or None if there are none."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    paths = (status.getPath().toString() for status in fs.listStatus(hadoop_path))
    return next((path for path in paths if path.endswith(".parquet")), None)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which a failed job cannot leave partially written. It must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small dictionary as a JSON file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a file written by :func:`write_json`. Return None if it is missing or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
