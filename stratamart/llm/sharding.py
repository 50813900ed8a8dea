"""Size-balanced sharding using histogram sort (Kale and Krishnan, ICPP 1993).

Rows are sorted by key, with a hash of the id as tiebreaker. Each pass computes the exact number of
bytes between adjacent probes (candidate split points), and adds probes only where the histogram is
still too coarse. The passes read three numbers per row; the full rows are shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.llm.arrays import lengths_to_offsets, find_runs
from stratamart.llm.frames import unique_column_name
from stratamart.session import materialize, get_shuffle_partitions

SAMPLES_PER_SPLITTER = 64
BUCKETS_PER_TASK = 4

_INT64_MIN = -(1 << 63)

SplitPoint = tuple[int, int]


class _Bucket(NamedTuple):
    """Statistics for the rows between one probe (inclusive) and the next (exclusive)."""

    probe: SplitPoint
    rows: int
    size: int
    min_key: int
    max_key: int
    min_tie: int
    max_tie: int

    def divide(self, n_parts: int) -> list[SplitPoint]:
        """Return evenly spaced probes, splitting on the tiebreaker only if all keys are equal."""
        if self.min_key < self.max_key:
            return [
                (key, _INT64_MIN)
                for key in _interpolate_split_points(
                    self.min_key, self.max_key, n_parts
                )
            ]
        return [
            (self.min_key, tie)
            for tie in _interpolate_split_points(self.min_tie, self.max_tie, n_parts)
        ]


def stored_size(text: Column | str = "text") -> Column:
    """Return the text's length in UTF-8 bytes (0 if null), plus one byte for a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    *,
    key: Column | None = None,
    size: Column | None = None,
    id_column: str = "doc_id",
    tolerance: float = 0.001,
    max_group_share: float = 0.1,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (position in the shard), numbered consecutively from 0.

    Shards are contiguous ranges of the integer ``key`` (default: a hash of the text), balanced by
    ``size`` (default: ``stored_size``). Each splitter is within ``tolerance`` times the shard size
    of its ideal position, or else at the nearest key boundary. Rows with the same key stay in one
    shard unless their total size exceeds ``max_group_share`` of it. The shuffle uses all of the
    session's shuffle partitions, regardless of the number of shards.

    Null keys sort first, and a null or negative size counts as 0. Rows with the same key and id get
    consecutive slots. If there are fewer rows than shards, or a row is larger than a shard, some
    shards are empty. Empty input returns no rows. Existing ``shard`` and ``slot`` columns are
    overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    key = F.coalesce(
        (F.xxhash64("text") if key is None else key).cast("bigint"), F.lit(_INT64_MIN)
    )
    size = F.greatest(
        (stored_size() if size is None else size).cast("bigint"), F.lit(0)
    )
    tiebreaker = F.xxhash64(id_column)
    n_tasks = get_shuffle_partitions(documents.sparkSession)

    keys_df = documents.select(
        key.alias("key"), tiebreaker.alias("tie"), size.alias("size")
    )
    keys_df = materialize(keys_df, "shard-keys")
    probes = [(_INT64_MIN, _INT64_MIN)]
    while True:
        histogram = _Histogram(
            _count_buckets(keys_df, probes), n_shards, max_group_share
        )
        new_probes = histogram.further_probes(tolerance, n_tasks)
        if not new_probes:
            break
        probes = sorted([*histogram.probes, *new_probes])

    route_col = unique_column_name(documents, "route")
    task_col = unique_column_name(documents, "task")
    routed = documents.withColumn(route_col, histogram.route(key, tiebreaker, n_tasks))
    row_number = F.row_number().over(
        Window.partitionBy(task_col).orderBy(key, tiebreaker)
    )
    return (
        routed.withColumn(task_col, F.col(route_col)["task"])
        .repartitionById(n_tasks, task_col)
        .withColumns(
            {
                "shard": F.col(route_col)["shard"],
                "slot": F.col(route_col)["offset"] + row_number - 1,
            }
        )
        .drop(route_col, task_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with a contiguous range of slots in each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class _Histogram:
    """Exact cumulative totals per probe. Edge i precedes bucket i; the last edge is the end."""

    def __init__(
        self, buckets: Sequence[_Bucket], n_shards: int, max_group_share: float
    ):
        self.buckets = buckets
        self.probes = [bucket.probe for bucket in buckets]
        self.rows_below = lengths_to_offsets([bucket.rows for bucket in buckets])
        self.size_below = lengths_to_offsets([bucket.size for bucket in buckets])
        self.shard_size = self.size_below[-1] / n_shards
        self.ideal = np.arange(1, n_shards) * self.shard_size
        self.splitters = self._nearest_edges(max_group_share * self.shard_size)
        # Weight by row count as well as bytes, so that many tiny rows are also spread across tasks.
        fractions = [
            totals / max(1, totals[-1]) for totals in (self.rows_below, self.size_below)
        ]
        self.work_below = np.mean(fractions, axis=0)

    def further_probes(self, tolerance: float, n_tasks: int) -> list[SplitPoint]:
        """Return probes for buckets that may contain a better splitter or would overload a task."""
        load = np.diff(self.work_below) * n_tasks * BUCKETS_PER_TASK
        n_parts = {
            bucket: math.ceil(2 * load[bucket]) for bucket in np.flatnonzero(load > 1)
        }
        off_target = (
            abs(self.size_below[self.splitters] - self.ideal)
            > tolerance * self.shard_size
        )
        for bucket in (
            np.searchsorted(self.size_below, self.ideal[off_target], "right") - 1
        ):
            n_parts[bucket] = max(n_parts.get(bucket, 0), SAMPLES_PER_SPLITTER)
        return [
            probe
            for bucket, n in n_parts.items()
            for probe in self.buckets[bucket].divide(n)
        ]

    def route(self, key: Column, tiebreaker: Column, n_tasks: int) -> Column:
        """Return a row's shard, sort task, and the offset from its index in the task to its slot."""
        shard = np.searchsorted(self.splitters, np.arange(len(self.buckets)), "right")
        task = np.minimum(
            (self.work_below[:-1] * n_tasks).astype(np.int64), n_tasks - 1
        )
        task_start, shard_start = (
            self.rows_below[np.searchsorted(x, x)] for x in (task, shard)
        )
        routes = pa.StructArray.from_arrays(
            [shard.astype(np.int32), task.astype(np.int32), task_start - shard_start],
            ["shard", "task", "offset"],
        )
        return _lookup_by_range(
            self.probes, routes, "shard int, task int, offset bigint", key, tiebreaker
        )

    def _nearest_edges(self, max_group_size: float) -> np.ndarray:
        """Return the edge nearest each ideal position that does not split a small key group."""
        starts, lengths = find_runs(
            np.array([bucket.min_key for bucket in self.buckets], np.int64)
        )
        group_sizes = self.size_below[starts + lengths] - self.size_below[starts]
        can_split = np.append(np.repeat(group_sizes > max_group_size, lengths), True)
        can_split[starts] = True
        edges = np.flatnonzero(can_split)
        edge_offsets = self.size_below[edges]
        return edges[
            np.searchsorted((edge_offsets[:-1] + edge_offsets[1:]) / 2, self.ideal)
        ]


def _count_buckets(keys_df: DataFrame, probes: Sequence[SplitPoint]) -> list[_Bucket]:
    """Return the non-empty buckets in order, collecting at most one row per probe."""
    bucket_ids = pa.array(np.arange(len(probes)))
    bucket = _lookup_by_range(probes, bucket_ids, "bigint", F.col("key"), F.col("tie"))
    bounds = [agg_fn(column) for column in ("key", "tie") for agg_fn in (F.min, F.max)]
    totals = keys_df.groupBy(bucket).agg(F.count("*"), F.sum("size"), *bounds).collect()
    return [_Bucket(probes[bucket_id], *stats) for bucket_id, *stats in sorted(totals)]


def _lookup_by_range(
    probes: Sequence[SplitPoint],
    values: pa.Array,
    value_type: str,
    key: Column,
    tiebreaker: Column,
) -> Column:
    """Look up the value for the last probe at or before each row's sort key."""
    encoded_probes = _encode_sort_keys(*np.array(probes, np.int64).reshape(-1, 2).T)

    @F.arrow_udf(value_type)
    def lookup_values(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        sort_keys = _encode_sort_keys(keys.to_numpy(), tiebreakers.to_numpy())
        return values.take(np.searchsorted(encoded_probes, sort_keys, "right") - 1)

    return lookup_values(key, tiebreaker)


def _encode_sort_keys(keys: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
    """Encode pairs of signed integers as order-preserving byte strings."""
    return (
        (np.column_stack([keys, tiebreakers]) ^ np.int64(_INT64_MIN))
        .astype(">i8")
        .view("S16")
        .ravel()
    )


def _interpolate_split_points(low: int, high: int, n_parts: int) -> set[int]:
    return {
        low + 1 + (high - low) * i // n_parts for i in range(1, n_parts) if low < high
    }
