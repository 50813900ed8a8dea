"""Readers for typed source tables stored in one folder as ``<table>.parquet`` (file or folder)."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stratamart.schemas import SOURCES
from stratamart.session import apply_join_settings, scale_shuffle_partitions
from stratamart.sources.files import escape_glob, exists, size_in_bytes

# Reads a table by name. Jobs accept a reader so they can run against any layer or folder.
TableReader = Callable[[str], DataFrame]

# Split a large backlog into several micro-batches so that a failure only reprocesses one of them.
STREAM_OPTIONS = {"maxFilesPerTrigger": "10000"}


def table_path(folder: str, table: str) -> str:
    """Return the path of a source table."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    reader = apply_join_settings(spark).read.schema(SOURCES[table])
    path = table_path(folder, table)
    if exists(spark, path):
        scale_shuffle_partitions(spark, size_in_bytes(spark, path))
    return reader.parquet(path)


def make_folder_reader(spark: SparkSession, folder: str) -> TableReader:
    """Return a reader for the source tables in ``folder``."""
    return partial(read_table, spark, folder)


def stream_table(
    spark: SparkSession, folder: str, table: str, **options: str
) -> DataFrame:
    """Read a source table as a file stream, passing ``options`` to Spark's file source."""
    # The file source treats a plain path as a folder, whereas a glob can also match a single file.
    pattern = table_path(escape_glob(folder), f"{{{table}}}")
    reader = apply_join_settings(spark).readStream.schema(SOURCES[table])
    return reader.options(**STREAM_OPTIONS | options).parquet(pattern)
