"""Build word shingle sets and find the shingles they share, ordered by ascending frequency.

A shingle is a 64-bit hash. A set is identified by its size and a 64-bit fingerprint, so duplicate
texts map to the same set. Shingles are counted exactly across all sets. They are shuffled in packed
blocks of about nine bytes per shingle, and those unique to one set (the majority) are then dropped.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stratamart.llm.arrays import (
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    mix64,
)
from stratamart.llm.frames import (
    MAX_UNSLICED_BATCH_BYTES,
    summarize_texts,
    with_text_fields,
)
from stratamart.llm.words import Words
from stratamart.session import materialize, get_shuffle_partitions

SET = ["size", "fingerprint"]

SHINGLES_PER_BUCKET = 3 << 20
# A shingle found in this many texts of one slice, or a set with this many duplicates, may skew a
# bucket. Size-limited lists of the most frequent are broadcast: hot shingles are salted and hot sets
# are emitted only once. Any other accounts for at most a few millionths of all shingles.
FREQUENT_SHINGLE_THRESHOLD = 8
MAX_LISTED = 1 << 20

_BLOCK_SCHEMA = (
    "bucket int, fingerprints binary, sizes binary, lengths binary, items binary"
)
_BLOCK_DTYPES = {
    "fingerprints": "<i8",
    "sizes": "<i4",
    "lengths": "<i4",
    "items": "<u8",
}
# A token's high bits hold the shingle's quantized log frequency, so the rarest tokens sort first.
_GRADE_SHIFT = 55
_GRADES_PER_DOUBLING = 6


class _PartialSets(NamedTuple):
    """A batch of partial shingle sets, where ``lengths`` is the number of ``items`` in each."""

    fingerprints: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    def pack(self, buckets: np.ndarray) -> pa.Table:
        """Serialize the items into one block per non-empty bucket."""
        downcast_buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        order = np.argsort(downcast_buckets, kind="stable")
        buckets = buckets[order]
        set_idx = parent_indices(self.lengths)[order]
        starts, lengths = find_runs(buckets, set_idx)
        set_idx = set_idx[starts]
        buckets = buckets[starts]
        set_offsets = np.append(find_runs(buckets)[0], len(buckets))
        columns = (
            self.fingerprints[set_idx],
            self.sizes[set_idx],
            lengths,
            self.items[order],
        )
        column_bounds = (
            set_offsets,
            set_offsets,
            set_offsets,
            lengths_to_offsets(lengths)[set_offsets],
        )
        blocks = {"bucket": pa.array(buckets[set_offsets[:-1]], pa.int32())}
        for (name, dtype), column, bounds in zip(
            _BLOCK_DTYPES.items(), columns, column_bounds
        ):
            column = column.astype(dtype, copy=False)
            offsets = pa.py_buffer((bounds * column.itemsize).astype(np.int32))
            buffers = [None, offsets, pa.py_buffer(column)]
            blocks[name] = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
        return pa.table(blocks)

    def only(self, mask: np.ndarray) -> _PartialSets:
        """Filter the partial sets by a boolean mask."""
        items = self.items[np.repeat(mask, self.lengths)]
        return _PartialSets(
            self.fingerprints[mask], self.sizes[mask], self.lengths[mask], items
        )

    def home_buckets(self, n_buckets: int) -> np.ndarray:
        """Return each item's bucket when partitioning by set fingerprint."""
        return np.repeat(self.fingerprints % n_buckets, self.lengths)


def shingle_sets(
    documents: DataFrame, text_column: str, id_column: str, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``id`` and set key, and the ``tokens`` of each set that has any.

    Tokens encode the shingles that may also occur in another set, sorted by ascending frequency.
    """
    texts = documents.select(id_column, text_column).toDF("id", "text")
    sets_df = materialize(_with_shingle_sets(texts, width).drop("text"), "shingle-sets")
    n_shingles = sets_df.agg(F.sum("size")).first()[0] or 0
    spark = documents.sparkSession
    n_tasks = get_shuffle_partitions(spark)
    n_buckets = max(n_tasks, math.ceil(n_shingles / SHINGLES_PER_BUCKET))
    hot_shingles = spark.sparkContext.broadcast(_most_frequent_shingles(sets_df))
    hot_sets = spark.sparkContext.broadcast(_most_duplicated_sets(sets_df))

    def partition_by_shingle(texts: pa.Array, id_hashes: pa.Array) -> list[pa.Array]:
        sets, (hot_hashes, representatives) = _shingle(texts, width), hot_sets.value
        duplicate_idx, match_idx = HashIndex(hot_hashes).find(
            _set_hashes(sets.sizes, sets.fingerprints)
        )
        should_emit = np.ones(len(texts), bool)
        should_emit[duplicate_idx] = (
            id_hashes.to_numpy()[duplicate_idx] == representatives[match_idx]
        )
        sets = sets.only(should_emit)
        buckets = (sets.items % np.uint64(n_buckets)).view(np.int64)
        hot_idx, _ = HashIndex(hot_shingles.value[0]).find(sets.items)
        buckets[hot_idx] = sets.home_buckets(n_buckets)[hot_idx]
        return [column.combine_chunks() for column in sets.pack(buckets).columns]

    def partition_tokens_by_set(blocks: pa.Table) -> pa.Table:
        bucket = blocks["bucket"][0].as_py()
        shared = _shared_tokens(_unpack(blocks), bucket, n_buckets, *hot_shingles.value)
        return shared.pack(shared.home_buckets(n_buckets))

    def merge_blocks(blocks: pa.Table) -> pa.Table:
        return _merge_partial_sets(_unpack(blocks))

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        return blocks.repartitionById(n_tasks, "bucket").groupBy("bucket")

    blocks = summarize_texts(
        texts,
        partition_by_shingle,
        _BLOCK_SCHEMA,
        "text",
        F.xxhash64("id"),
        slice_bytes=MAX_UNSLICED_BATCH_BYTES,
    )
    blocks = group_by_bucket(blocks).applyInArrow(
        partition_tokens_by_set, _BLOCK_SCHEMA
    )
    schema = "size bigint, fingerprint bigint, tokens array<bigint>"
    return sets_df.select("id", *SET), group_by_bucket(blocks).applyInArrow(
        merge_blocks, schema
    )


def _with_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Add each text's set key, and attach each slice's frequent shingles to its first row."""

    def compute_set_stats(texts: pa.Array) -> list:
        sets = _shingle(texts, width)
        sorted_shingles = np.sort(sets.items)
        starts, counts = find_runs(sorted_shingles)
        is_frequent = counts >= FREQUENT_SHINGLE_THRESHOLD
        frequent = pa.StructArray.from_arrays(
            [sorted_shingles[starts[is_frequent]].view(np.int64), counts[is_frequent]],
            ["shingle", "texts"],
        )
        list_lengths = np.where(np.arange(len(texts)) == 0, len(frequent), 0)
        return [sets.sizes, sets.fingerprints, to_list_array(list_lengths, frequent)]

    schema = "size long, fingerprint long, frequent array<struct<shingle: long, texts: long>>"
    return with_text_fields(
        texts, compute_set_stats, schema, "text", slice_bytes=MAX_UNSLICED_BATCH_BYTES
    )


def _most_frequent_shingles(sets_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    counts = (
        sets_df.select(F.inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
        .orderBy(F.desc("texts"), "shingle")
        .limit(MAX_LISTED)
        .toArrow()
    )
    return counts["shingle"].to_numpy().view(np.uint64), counts["texts"].to_numpy()


def _most_duplicated_sets(sets_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the top duplicated sets by total shingles, each with its representative's id hash."""
    counts = (
        sets_df.groupBy(*SET)
        .agg(F.min(F.xxhash64("id")), F.count("*").alias("copies"))
        .filter(F.col("copies") >= FREQUENT_SHINGLE_THRESHOLD)
        .orderBy(F.desc(F.col("copies") * F.col("size")), *SET)
        .limit(MAX_LISTED)
        .toArrow()
    )
    sizes, fingerprints, representatives, _ = (
        column.to_numpy() for column in counts.columns
    )
    return _set_hashes(sizes, fingerprints), representatives


def _set_hashes(sizes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints + sizes).view(np.uint64)


def _shingle(texts: pa.Array, width: int) -> _PartialSets:
    words = Words(texts, lower=True)
    windows = words.window_hashes(width)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    spans = zip(words.offsets.tolist(), counts.tolist())
    sorted_shingles = np.concatenate(
        [np.sort(windows[start : start + count]) for start, count in spans]
    )
    distinct_idx, _ = find_runs(parent_indices(counts), sorted_shingles)
    offsets = np.searchsorted(distinct_idx, lengths_to_offsets(counts))
    items = sorted_shingles[distinct_idx]
    sizes = np.diff(offsets)
    fingerprints = np.diff(lengths_to_offsets(mix64(items).view(np.int64))[offsets])
    return _PartialSets(fingerprints, sizes, sizes, items)


def _deduplicate_sets(sets: _PartialSets) -> _PartialSets:
    """Keep the first partial set per set key; duplicates within a bucket are identical."""
    order = np.lexsort((sets.sizes, sets.fingerprints))
    is_first = np.zeros(len(order), bool)
    is_first[order[find_runs(sets.fingerprints[order], sets.sizes[order])[0]]] = True
    return sets.only(is_first)


def _unpack(blocks: pa.Table) -> _PartialSets:
    buffers = {name: b"".join(blocks[name].to_pylist()) for name in _BLOCK_DTYPES}
    return _PartialSets(
        *[np.frombuffer(buffers[name], dtype) for name, dtype in _BLOCK_DTYPES.items()]
    )


def _shared_tokens(
    partials: _PartialSets,
    bucket: int,
    n_buckets: int,
    hot_shingles: np.ndarray,
    hot_counts: np.ndarray,
) -> _PartialSets:
    """Count a bucket's shingles and encode those shared between sets as compact unique tokens."""
    partials = _deduplicate_sets(partials)
    sorted_shingles = np.sort(partials.items)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    duplicates = np.delete(duplicates, HashIndex(hot_shingles).find(duplicates)[0])
    starts, counts = find_runs(duplicates)

    # Hot shingles are salted across all buckets, so their ids come from the broadcast list.
    base_id = (bucket + 1) * ((1 << _GRADE_SHIFT) >> n_buckets.bit_length())
    shingle_ids = np.append(
        np.arange(len(hot_shingles)), base_id + np.arange(len(starts))
    )
    log_counts = _GRADES_PER_DOUBLING * np.log2(np.append(hot_counts, counts + 1))
    tokens = np.rint(log_counts).astype(np.int64) << _GRADE_SHIFT | shingle_ids
    item_idx, token_idx = HashIndex(np.append(hot_shingles, duplicates[starts])).find(
        partials.items
    )
    lengths = np.diff(np.searchsorted(item_idx, lengths_to_offsets(partials.lengths)))
    return partials._replace(lengths=lengths, items=tokens[token_idx].view(np.uint64))


def _merge_partial_sets(partials: _PartialSets) -> pa.Table:
    order = np.lexsort((partials.sizes, partials.fingerprints))
    starts, _ = find_runs(partials.fingerprints[order], partials.sizes[order])
    token_lists = to_list_array(partials.lengths, partials.items.view(np.int64)).take(
        order
    )
    offsets = token_lists.offsets.to_numpy()[np.append(starts, len(order))]
    tokens = token_lists.values.to_numpy().copy()
    for start, stop in zip(offsets, offsets[1:]):
        tokens[start:stop].sort()
    first_idx = order[starts]
    columns = [
        partials.sizes[first_idx].astype(np.int64),
        partials.fingerprints[first_idx],
    ]
    return pa.table(
        [*columns, to_list_array(np.diff(offsets), tokens)], [*SET, "tokens"]
    )
