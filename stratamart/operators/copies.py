"""Counted rows: exact duplicates represented as a single row with a count.

No partition key can distribute identical rows across tasks. Aggregating them before a shuffle
collapses even a very large group of duplicates to one row. In a DataFrame without the count
column, each row has an implicit count of 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions import ColumnOrName, as_column
from stratamart.functions.numbers import total
from stratamart.operators.rows import spread

COPY_COUNT_COLUMN = "_copies"
COPIES_PER_SLICE = 1_000


def copy_count(df: DataFrame) -> Column:
    """Return the number of rows that each row of ``df`` represents."""
    return (
        F.col(COPY_COUNT_COLUMN)
        if COPY_COUNT_COLUMN in df.columns
        else F.lit(1).cast("bigint")
    )


def value_columns(df: DataFrame) -> list[str]:
    """Return all column names except the count column."""
    return [column for column in df.columns if column != COPY_COUNT_COLUMN]


def collapse_duplicates(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one counted row per distinct combination of ``columns`` (default: all columns)."""
    return df.groupBy(*(columns or value_columns(df))).agg(
        F.sum(copy_count(df)).alias(COPY_COUNT_COLUMN)
    )


def split_counted_rows(df: DataFrame, out: str) -> DataFrame:
    """Split counted rows into slices of bounded size, with each slice's offset in ``out``."""
    copies = F.col(COPY_COUNT_COLUMN)
    slice_size = F.lit(COPIES_PER_SLICE)
    slices = df.withColumn(out, F.explode(F.sequence(F.lit(0), copies - 1, slice_size)))
    return slices.withColumn(
        COPY_COUNT_COLUMN, F.least(copies - F.col(out), slice_size)
    )


def expand_counted_rows(df: DataFrame) -> DataFrame:
    """Expand counted rows back into duplicates, distributing large counts across tasks."""
    columns = value_columns(df)
    slices = spread(split_counted_rows(df, "_skip"), *columns, "_skip")
    return slices.withColumn(
        COPY_COUNT_COLUMN, F.explode(F.sequence(F.lit(1), COPY_COUNT_COLUMN))
    ).select(*columns)


def weighted_count(condition: Column | None = None) -> Column:
    """Sum the copy counts in a group, optionally only for rows matching ``condition``."""
    return total(
        COPY_COUNT_COLUMN
        if condition is None
        else F.when(condition, F.col(COPY_COUNT_COLUMN))
    )


def weighted_sum(value: ColumnOrName) -> Column:
    """Sum ``value`` weighted by copy count, returning 0 if there are no values."""
    return total(as_column(value) * F.col(COPY_COUNT_COLUMN))
