"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    fs, hadoop_path = resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {folder}")
    return folder


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog and jobs resolve the same location."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a marker file containing ``text``, failing if the path already exists."""
    fs, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small marker file as text."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_partitioned(
    df: DataFrame, folder: str, column: str, values: Iterable[str]
) -> None:
    """Write ``df`` as partitioned Parquet in one pass, with a folder per value even if empty."""
    df.write.partitionBy(column).parquet(folder)
    for value in values:
        make_folder(df.sparkSession, partition_folder(folder, column, value))


def partition_folder(folder: str, column: str, value: str) -> str:
    """Return the Hive-style partition path for ``column`` and ``value``."""
    return f"{folder}/{column}={value}"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
