"""Skew-resistant deduplication and top-N selection. No task receives all rows of one key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.functions import ColumnOrName
from stratamart.functions.text import normalize_key
from stratamart.operators.joins import join_on

SHARDS = 1_024


def shard() -> Column:
    """Return a salt that distributes a key's rows, including exact duplicates, by input partition.

    Unlike a random salt, it does not depend on row order, so it is stable across task retries.
    """
    return F.spark_partition_id() % SHARDS


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``."""
    return top_per_key(
        df, [normalize_key(df, key) for key in keys], order, 1, "_rank"
    ).drop("_rank")


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    limit: int,
    out: str,
) -> DataFrame:
    """Return the top ``limit`` rows per unnormalized key, with a 1-based rank in ``out``.

    Spark also applies the rank limit before the shuffle, so each input task emits at most
    ``limit`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(out, rank).filter(F.col(out) <= limit)


def newest_first(
    date_column: str, tiebreakers: Sequence[ColumnOrName]
) -> list[ColumnOrName]:
    """Return a sort order of date descending with nulls last, then tiebreakers ascending."""
    return [F.desc_nulls_last(date_column), *tiebreakers]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    tiebreakers: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the latest row for each key, with all its columns."""
    return first_per_key(df, keys, newest_first(date_column, tiebreakers))


def duplicates_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the rows that ``first_per_key`` drops, including exact duplicates of the kept row.

    Rows are ranked within each shard first, so only each shard's top row goes to the final task.
    """
    normalized_keys = [normalize_key(df, column) for column in keys]
    shard_window = Window.partitionBy(*normalized_keys, "_shard").orderBy(*order)
    key_window = Window.partitionBy(
        *normalized_keys, F.when(F.col("_lost"), F.col("_shard"))
    )
    return (
        df.withColumn("_shard", shard())
        .withColumn("_lost", F.row_number().over(shard_window) > 1)
        .withColumn("_place", F.row_number().over(key_window.orderBy(*order)))
        .filter(F.col("_lost") | (F.col("_place") > 1))
        .select(*df.columns)
    )


def rows_with_max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all rows with the maximum value of ``column`` for their unnormalized key."""
    max_values = df.groupBy(*keys).agg(F.max(column).alias(column))
    return join_on(df, max_values, [*keys, column], "left_semi")
