"""Global running totals and gap-free row numbers without a single-partition window.

Rows are range-partitioned by sort key, each range is summed in its own window, and the totals of
the preceding ranges are added as offsets. The result is one lazy plan, so it can back a view.
Range boundaries depend only on row values, so they are stable across task retries and separate
reads. They affect only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratamart.functions.arrays import count_below, exclusive_prefix_sums
from stratamart.operators.copies import (
    COPY_COUNT_COLUMN,
    collapse_duplicates,
    copy_count,
    split_counted_rows,
    value_columns,
)
from stratamart.session import get_shuffle_partitions

RANGES_PER_TASK = 16
MAX_RANGES = 1 << 17


def range_count(spark: SparkSession) -> int:
    """Return the number of ranges to use for range partitioning."""
    return min(MAX_RANGES, RANGES_PER_TASK * get_shuffle_partitions(spark))


def running_totals(
    df: DataFrame, order: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in ``totals``.

    ``order`` is ascending with nulls first, and only equal rows may tie. Values must not be null.
    The plan reads ``df`` three times, so materialize it first if it is expensive to compute.
    """
    num_ranges = range_count(df.sparkSession)
    ranged_df = _with_range_id(df, order, num_ranges)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
        )
        .withColumn(
            "_before", F.get(_range_offsets(ranged_df, totals, num_ranges), "_range")
        )
        .select(
            *df.columns,
            *[(F.col(name) + F.col("_before")[name]).alias(name) for name in totals],
        )
    )


def add_surrogate_key(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Prepend a surrogate key from 1 to N, sorted by ``order`` and then by all other columns.

    Duplicate rows get consecutive keys. Counted rows in ``df`` are expanded in the output.
    """
    columns = value_columns(df)
    tiebreakers = [column for column in columns if column not in order]
    copies = F.col(COPY_COUNT_COLUMN)
    # Both branches end in a shuffle, which the three reads of the input can reuse.
    counted = (
        df.repartition(*columns)
        if COPY_COUNT_COLUMN in df.columns
        else collapse_duplicates(df)
    )
    # Slicing lets a heavily duplicated row span multiple ranges.
    slices = split_counted_rows(counted, "_skip")
    numbered = running_totals(
        slices, [*order, *tiebreakers, "_skip"], {"_last": copies}
    )
    surrogate_keys = F.sequence(F.col("_last") - copies + 1, F.col("_last"))
    return numbered.select(F.explode(surrogate_keys).alias(out), *columns)


def _with_range_id(df: DataFrame, order: Sequence[str], num_ranges: int) -> DataFrame:
    """Add a 0-based ``_range`` id. Upper boundaries are inclusive, so the ids have no gaps."""
    sort_key = F.struct(*order)
    # Hash rows into buckets and use each bucket's lowest-scoring row as a range boundary. This is
    # an unbiased sample, and dividing the score weights each row by its copy count.
    sample_score = F.shiftrightunsigned(F.xxhash64(*df.columns), 1) / copy_count(df)
    boundaries = (
        df.groupBy(F.pmod(F.hash(*df.columns), num_ranges - 1))
        .agg(F.min(F.struct(sample_score, sort_key.alias("cut")))["cut"].alias("cut"))
        .agg(F.sort_array(F.collect_set("cut")))
    )
    # Subqueries are not allowed inside a lambda, but the optimizer inlines this one there.
    range_id = count_below(F.col("_cuts"), sort_key, num_ranges - 1)
    return df.withColumn("_cuts", boundaries.scalar()).select(
        *df.columns, range_id.alias("_range")
    )


def _range_offsets(
    ranged_df: DataFrame, totals: Mapping[str, Column], num_ranges: int
) -> Column:
    """Return an array containing, for each range, the totals of all preceding ranges."""
    offsets = [
        exclusive_prefix_sums(F.col("sums")[name], num_ranges).alias(name)
        for name in totals
    ]
    return (
        ranged_df.groupBy("_range")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .agg(F.sort_array(F.collect_list(F.struct("_range", *totals))).alias("sums"))
        .select(*offsets)
        .select(F.arrays_zip(*totals))
        .scalar()
    )
