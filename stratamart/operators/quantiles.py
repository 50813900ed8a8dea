"""Quantiles of 64-bit integers using radix selection, without sorting or collecting any group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.operators.copies import COPY_COUNT_COLUMN, collapse_duplicates
from stratamart.operators.joins import join_on
from stratamart.session import materialize

DIGIT_BITS = 16


def integer_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and named quantiles, weighting rows by copy count if present.

    A quantile is the smallest value with at least that fraction of the group at or below it. Values
    must not be null. Value counts are computed first; each pass then resolves the next 16 bits of
    every quantile from a histogram of at most 65,536 bins.
    """
    value = F.col(column).cast("bigint").alias("_value")
    counts_df = materialize(collapse_duplicates(df, *keys, value), "values")
    target_ranks = [
        F.struct(
            F.lit(name).alias("_level"), F.ceil(F.col("count") * level).alias("_rank")
        )
        for name, level in levels.items()
    ]
    totals_df = counts_df.groupBy(*keys).agg(F.sum(COPY_COUNT_COLUMN).alias("count"))
    target_bins_df = totals_df.select(
        "*", F.inline(F.array(*target_ranks)), F.lit(0).alias("_prefix")
    )

    group_columns = [*keys, "count", "_level", "_rank"]
    prefix = F.lit(0)
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*group_columns).orderBy("_prefix")
    ) - F.col("_rows")
    for shift in reversed(range(0, 64, DIGIT_BITS)):
        candidates_df = join_on(
            counts_df.withColumn("_prefix", prefix),
            target_bins_df,
            [*keys, "_prefix"],
            "inner",
        )
        prefix = F.shiftright("_value", shift)
        target_bins_df = (
            candidates_df.groupBy(*group_columns, prefix.alias("_prefix"))
            .agg(F.sum(COPY_COUNT_COLUMN).alias("_rows"))
            .withColumn("_rank", F.greatest("_rank", F.lit(1)) - preceding_count)
            .filter(F.col("_rank").between(1, F.col("_rows")))
        )
    quantiles = [
        F.max(F.when(F.col("_level") == name, F.col("_prefix"))).alias(name)
        for name in levels
    ]
    return target_bins_df.groupBy(*keys, "count").agg(*quantiles)
