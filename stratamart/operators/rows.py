"""Helpers for selecting, renaming, filtering, repartitioning and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.functions.text import (
    normalize_key,
    is_string_column,
    normalize_text_key,
)
from stratamart.session import get_shuffle_partitions


def project_rename(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``renames``, in mapping order."""
    return df.select(*renames).toDF(*renames.values())


def filter_by_key(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return rows whose key equals ``value``, ignoring case and trailing spaces for string keys."""
    target_key = (
        normalize_text_key(F.lit(value))
        if is_string_column(df, column)
        else F.lit(value)
    )
    return df.filter(normalize_key(df, column) == target_key)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of the ``keys`` is null."""
    return reduce(lambda acc, key: acc.filter(F.isnotnull(key)), keys, df)


def first_rows(df: DataFrame, count: int, order: Sequence[str] = ()) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order``, or arbitrary rows if it is omitted."""
    return (df.orderBy(*order) if order else df).limit(count)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition before a fan-out, with a fixed count so Spark won't coalesce small partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


def labelled(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify each row's source after a union."""
    return df.select(*[F.lit(label).alias(name) for name, label in labels.items()], "*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
