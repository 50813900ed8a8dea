"""Column-level data quality checks and table profiling."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions import text
from stratamart.functions.numbers import total
from stratamart.operators.rows import union_by_name


def key_violations(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate or null key values with their row counts."""
    return (
        _value_counts(df, column)
        .filter((F.col("rows") > 1) | F.isnull("value"))
        .select(
            F.col("value").cast("string").alias("key_value"),
            F.col("rows").alias("count_id"),
        )
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the column's distinct values, including null."""
    return _value_counts(df, column).select(F.col("value").alias("code_value"))


def untrimmed_values(df: DataFrame, column: str) -> DataFrame:
    """Return values with leading or trailing spaces, and which ``side`` is padded."""
    side = text.detect_padding(column)
    return df.filter(side.isNotNull()).select(
        F.col(column).alias("raw_value"), side.alias("side")
    )


def nonpositive_values(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null, zero or negative."""
    return df.filter(F.isnull(column) | (F.col(column) <= 0))


def prefixed_values(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Return rows where the column starts with ``prefix``, ignoring case."""
    return df.filter(text.has_prefix(column, prefix))


def future_dates(df: DataFrame, column: str, today: date) -> DataFrame:
    """Return rows where the date is after ``today``."""
    return df.filter(F.col(column) > F.lit(today))


def decode_preview(df: DataFrame, column: str, labels: Mapping[str, str]) -> DataFrame:
    """Return each distinct raw code with its decoded label and row count."""
    return (
        df.groupBy(F.col(column).alias("raw_value"))
        .agg(F.count("*").alias("row_count"))
        .select(
            "raw_value", text.decode("raw_value", labels).alias("label"), "row_count"
        )
    )


def count_keys_per_source(sources: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Count rows per non-null key across single-column sources, with one count column each."""
    keys_df = union_by_name(
        df.dropna().select(
            text.normalize_key(df, df.columns[0]).alias(out), F.lit(name).alias("_of")
        )
        for name, df in sources.items()
    )
    return keys_df.groupBy(out).agg(
        *[F.count_if(keys_df["_of"] == name).alias(name) for name in sources]
    )


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute each column's named aggregates in one pass, returning one row per ``column_name``."""
    metric_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        for column, aggregates in metrics.items()
    ]
    return df.agg(F.array(*metric_structs).alias("rows")).select(F.inline("rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, total row count and null count."""
    metrics = {
        column: {
            "column_position": F.lit(position),
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(column),
        }
        for position, column in enumerate(df.columns, start=1)
    }
    return aggregate_per_column(df, metrics)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type and non-null count."""
    metrics = {
        column: {
            "column_position": F.lit(position),
            "column_type": F.lit(dtype),
            "value_count": F.count(column),
        }
        for position, (column, dtype) in enumerate(df.dtypes, start=1)
    }
    return aggregate_per_column(df, metrics)


def unpivot_as_strings(df: DataFrame) -> DataFrame:
    """Unpivot all columns into ``column_name`` and string ``value`` pairs, keeping nulls."""
    strings_df = df.select(*[F.col(column).cast("string") for column in df.columns])
    return strings_df.unpivot([], df.columns, "column_name", "value")


def column_profile(df: DataFrame, width: int) -> DataFrame:
    """Return exact row, null and distinct counts for each column. For string columns, also count
    blanks and values longer than ``width``, and report the maximum length.

    A single scan computes value counts for all columns, and the metrics are derived from those.
    """
    value, frequency = F.col("value"), F.col("count")
    counts_df = unpivot_as_strings(df).groupBy("column_name", "value").count()
    # Add a zero-count row per column so that an empty table still reports every column.
    zero_counts_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(df.columns)), F.lit(None).cast("string"), F.lit(0)
    )
    is_string = F.col("column_name").isin(
        [c for c in df.columns if text.is_string_column(df, c)]
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            total(frequency).alias("row_count"),
            total(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(is_string, total(F.when(F.trim(value) == "", frequency))).alias(
                "blank_count"
            ),
            F.when(is_string, total(F.when(F.length(value) > width, frequency))).alias(
                "overlong_count"
            ),
            F.when(is_string, F.max(F.length(value))).alias("max_length"),
        )
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value, grouping strings by normalized key under their minimum raw value."""
    raw_counts_df = df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("rows")
    )
    if not text.is_string_column(df, column):
        return raw_counts_df
    return raw_counts_df.groupBy(text.normalize_text_key("value")).agg(
        F.min("value").alias("value"), F.sum("rows").alias("rows")
    )
