"""Approximate profiling with bounded-size sketches, for tables where exact counts are too costly.

Table-wide sketches are merged in two stages, first within shards, so that no single task receives
a sketch from every input split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions.numbers import total
from stratamart.operators.dedupe import shard
from stratamart.operators.profiling import aggregate_per_column, unpivot_as_strings

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of about 0.8%.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a group's distinct non-null values, of any type."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Merge a group's sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def column_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's non-null count and approximate distinct count in one scan."""
    partial_aggs = [
        F.struct(
            F.count(column).alias("rows"), distinct_sketch(column).alias("seen")
        ).alias(column)
        for column in df.columns
    ]
    metrics = {
        column: {
            "value_count": total(F.col(column)["rows"]),
            "approx_distinct": estimate_distinct_count(F.col(column)["seen"]),
        }
        for column in df.columns
    }
    return aggregate_per_column(
        df.withColumn("_shard", shard()).groupBy("_shard").agg(*partial_aggs), metrics
    )


def find_frequent_values(df: DataFrame, share: float) -> DataFrame:
    """Find each column's non-null values that occur in at least ``share`` of the rows, in one scan.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of the row count, here
    under 10% of ``share``. No qualifying value is missed, and none below 80% of ``share`` is listed.
    """
    num_counters = F.lit(math.ceil(40 / share))

    def call_approx_top_k(step: str, argument: Column) -> Column:
        return F.call_function(f"approx_top_k_{step}", argument, num_counters)

    return (
        unpivot_as_strings(df)
        .withColumn("_shard", shard())
        .groupBy("column_name", "_shard")
        .agg(
            F.count("*").alias("rows"),
            call_approx_top_k("accumulate", F.col("value")).alias("seen"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            call_approx_top_k("combine", F.col("seen")).alias("seen"),
        )
        .select(
            "column_name",
            "rows",
            F.inline(call_approx_top_k("estimate", F.col("seen"))),
        )
        .filter(F.isnotnull("item") & (F.col("count") >= 0.9 * share * F.col("rows")))
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("approx_rows"),
        )
    )
