"""Exact Hamming k-NN search using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Binary codes are split into m 16-bit segments, each with its own hash table. Two codes that differ
by more than r bits in every segment are at least m * (r + 1) apart. Once all tables have been
probed up to radius r, a query whose k-th verified distance is below that bound is complete. The
remaining queries continue with a larger radius.

Rows and queries are hash-partitioned into blocks, and each task probes the tables of one row block
with one query block. Results are merged after every step, so a query terminates based on its global
top k rather than its top k within each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from stratamart.operators.rows import union_by_name
from stratamart.session import materialize, get_shuffle_partitions

SEGMENT_BITS = 16
# Radii probed in each step. The last steps cover more, since few keys are left to probe by then.
RADIUS_STEPS = (
    range(2),
    range(2, 3),
    range(3, 4),
    range(4, 5),
    range(5, 7),
    range(7, 17),
)
BLOCK_ROWS = 1 << 18

_CANDIDATE_BATCH_SIZE = 1 << 19
_NEIGHBOURS_SCHEMA = "query_id bigint, code binary, neighbour_id bigint, distance int"


def binary_quantize(embedding: Column | str) -> Column:
    """Quantize to one bit per element, set if it is positive. Null or empty vectors yield null."""

    @F.arrow_udf("binary")
    def sign_bits(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        byte_offsets = lengths_to_offsets((lengths + 7) // 8)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[concat_ranges(8 * byte_offsets[:-1], lengths)] = (
            vectors.flatten().fill_null(0).to_numpy() > 0
        )
        buffers = [
            pa.py_buffer(byte_offsets.astype(np.int32)),
            pa.py_buffer(np.packbits(bits)),
        ]
        codes = pa.Array.from_buffers(pa.binary(), len(vectors), [None, *buffers])
        return pc.if_else(lengths > 0, codes, None)

    return sign_bits(embedding)


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    code: str = "code",
    exclude_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest rows per ``query_id`` as ``rank``, ``neighbour_id``, ``distance``.

    Ties in Hamming distance are broken by id. A query gets fewer than ``k`` neighbours only if
    there are too few rows. Shorter codes are zero-padded. Rows and queries are deduplicated, those
    with a null id or code are dropped, and no other columns are read. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows, queries = (
        df.select(F.col(id_column).cast("bigint"), code)
        .toDF(name, "code")
        .dropna()
        .distinct()
        for df, name in ((rows, "neighbour_id"), (queries, "query_id"))
    )
    # Among rows with the same code, only the lowest ids can be in any top k. Spark also applies
    # the limit before the shuffle, so a very common code does not cause skew.
    id_rank = F.row_number().over(Window.partitionBy("code").orderBy("neighbour_id"))
    rows = materialize(
        rows.withColumn("n", id_rank).filter(F.col("n") <= k + 1).drop("n"), "codes"
    )
    queries = materialize(queries, "query-codes")
    (n_rows, row_bytes), (n_pending, query_bytes) = (
        df.agg(F.count("*"), F.max(F.length("code"))).first() for df in (rows, queries)
    )
    segments = math.ceil(8 * max(1, row_bytes or 0, query_bytes or 0) / SEGMENT_BITS)
    min_blocks = math.ceil(math.sqrt(get_shuffle_partitions(rows.sparkSession)))

    # Until a query has k neighbours, a sentinel row at the maximum distance ranks last.
    max_distance = F.lit(segments * SEGMENT_BITS)
    sentinel = {"neighbour_id": F.lit(None).cast("bigint"), "distance": max_distance}
    top_k = queries.withColumns(sentinel | {"rank": F.lit(1), "bound": max_distance})
    completed = [top_k.limit(0)]
    for radii in RADIUS_STEPS:
        if not n_pending:
            break
        n_blocks = [
            max(min_blocks, math.ceil(count / block_rows))
            for count in (n_rows, n_pending)
        ]
        pending = top_k.filter(F.col("rank") == 1).select("query_id", "code", "bound")
        matches = _probe_blocks(
            rows, pending, n_blocks, _Probe(segments, radii, k, exclude_own_id)
        )
        top_k = materialize(
            _top_k_per_query(matches.union(top_k.select(*matches.columns)), k),
            "neighbours",
        )
        is_complete = F.col("bound") < segments * radii.stop
        completed.append(top_k.filter(is_complete))
        top_k = top_k.filter(~is_complete)
        n_pending = top_k.filter(F.col("rank") == 1).count()
    return (
        union_by_name(completed)
        .select("query_id", "rank", "neighbour_id", "distance")
        .dropna()
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return the top k matches per query, with ``rank`` and their maximum distance as ``bound``."""
    window = Window.partitionBy("query_id", "code")
    rank = F.row_number().over(
        window.orderBy("distance", F.asc_nulls_last("neighbour_id"))
    )
    top_k = matches.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k.withColumn("bound", F.max("distance").over(window))


def _probe_blocks(
    rows: DataFrame, queries: DataFrame, n_blocks: list[int], probe: _Probe
) -> DataFrame:
    n_row_blocks, n_query_blocks = n_blocks

    def assign_block(id_column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(id_column), F.lit(count)).cast("int")

    def replicate(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def search(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return probe.search(row_block, query_block)

    keys = ["row_block", "query_block"]
    rows = rows.select(
        "*", assign_block("neighbour_id", n_row_blocks), replicate(n_query_blocks)
    )
    queries = queries.select(
        "*", replicate(n_row_blocks), assign_block("query_id", n_query_blocks)
    )
    rows, queries = (
        df.toDF(*df.columns[:-2], *keys).groupBy(*keys) for df in (rows, queries)
    )
    return rows.cogroup(queries).applyInArrow(search, _NEIGHBOURS_SCHEMA)


class _Probe:
    """A single search step over one block of rows."""

    def __init__(self, segments: int, radii: range, k: int, exclude_own_id: bool):
        self.segments = segments
        self.radii = radii
        self.k = k
        self.exclude_own_id = exclude_own_id

    def search(self, rows: pa.Table, queries: pa.Table) -> pa.Table:
        """Return up to k rows per query that are within its bound and not seen in earlier steps."""
        row_ids = rows["neighbour_id"].to_numpy()
        query_ids = queries["query_id"].to_numpy()
        row_codes = self._cut(rows["code"])
        query_codes = self._cut(queries["code"])
        bounds = queries["bound"].to_numpy()
        top_k = np.empty((0, 3), np.int64)
        for segment, query_idx, row_idx in self._candidates(
            row_codes, query_codes, bounds
        ):
            segment_distances = np.bitwise_count(
                query_codes[query_idx] ^ row_codes[row_idx]
            )
            distance = segment_distances.sum(axis=1, dtype=np.int64)
            # To avoid duplicates, emit a pair only from its first minimum-distance segment.
            mask = (segment_distances.argmin(axis=1) == segment) & (
                distance <= bounds[query_idx]
            )
            if self.exclude_own_id:
                mask &= query_ids[query_idx] != row_ids[row_idx]
            verified = np.column_stack(
                [query_idx[mask], distance[mask], row_ids[row_idx[mask]]]
            )
            top_k = self._keep_best(np.concatenate([top_k, verified]))
        query_idx, distance, neighbour_ids = top_k.T
        matches = queries.select(["query_id", "code"]).take(query_idx)
        matches = matches.append_column("neighbour_id", pa.array(neighbour_ids))
        return matches.append_column("distance", pa.array(distance, pa.int32()))

    def _candidates(
        self, row_codes: np.ndarray, query_codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield bounded batches of query-row pairs whose distance in a segment is in ``radii``."""
        popcounts = np.bitwise_count(np.arange(1 << SEGMENT_BITS))
        for segment in range(self.segments if len(row_codes) else 0):
            key_order = np.argsort(row_codes[:, segment], kind="stable")
            bucket_sizes = np.bincount(
                row_codes[:, segment], minlength=1 << SEGMENT_BITS
            )
            bucket_offsets = lengths_to_offsets(bucket_sizes)
            for radius in self.radii:
                masks = np.flatnonzero(popcounts == radius)
                # Prune queries using the lower bound on the distance of any pair first seen here.
                active = np.flatnonzero(bounds >= self.segments * radius + segment)
                for chunk in slices_by_weight(
                    np.full(len(active), len(masks)), _CANDIDATE_BATCH_SIZE
                ):
                    keys = query_codes[active[chunk], segment, None] ^ masks
                    hit_queries, hit_masks = np.nonzero(bucket_sizes[keys])
                    query_idx = active[chunk][hit_queries]
                    keys = keys[hit_queries, hit_masks]
                    for batch in slices_by_weight(
                        bucket_sizes[keys], _CANDIDATE_BATCH_SIZE
                    ):
                        counts = bucket_sizes[keys[batch]]
                        row_idx = key_order[
                            concat_ranges(bucket_offsets[keys[batch]], counts)
                        ]
                        yield segment, np.repeat(query_idx[batch], counts), row_idx

    def _keep_best(self, matches: np.ndarray) -> np.ndarray:
        matches = matches[np.lexsort(matches.T[::-1])]
        starts, lengths = find_runs(matches[:, 0])
        return matches[concat_ranges(starts, np.minimum(lengths, self.k))]

    def _cut(self, codes: pa.ChunkedArray) -> np.ndarray:
        padded = b"".join(
            code.ljust(2 * self.segments, b"\0") for code in codes.to_pylist()
        )
        return np.frombuffer(padded, np.uint16).reshape(-1, self.segments)
