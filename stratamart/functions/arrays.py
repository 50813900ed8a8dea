"""Column expressions for arrays with a known maximum size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""

    def binary_search(target: Column) -> Column:
        def advance(position: Column, stride: Column) -> Column:
            candidate = position + stride
            return F.when(
                F.get(sorted_array, candidate - 1) < target, candidate
            ).otherwise(position)

        return F.aggregate(_halving_strides(max_size), F.lit(0), advance)

    # Bind the value to a lambda argument so it is evaluated once rather than at every step.
    return F.transform(F.array(value), binary_search)[0]


def exclusive_prefix_sums(values: Column, max_size: int) -> Column:
    """Build an array whose element i is the sum of the first i values, in log(size) passes."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        _halving_strides(max_size), F.array_prepend(values, 0), add_shifted
    )


def _halving_strides(max_size: int) -> Column:
    return F.lit([1 << bit for bit in reversed(range(max_size.bit_length()))])
