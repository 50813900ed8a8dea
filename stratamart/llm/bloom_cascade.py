"""Exact set membership using a Bloom filter cascade (Larisch et al., IEEE S&P 2017).

The first level stores the member keys. The second stores the first level's false positives among
the rest of the universe, the third stores the second level's false positives among the members, and
so on until a level has none. Lookups are then exact for any key in the universe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.llm.arrays import GOLDEN_GAMMA, to_list_array, mix64
from stratamart.session import materialize

MAX_CASCADE_BYTES = 256 << 20
# A level with k hash functions has a false positive rate of 2 ** -k.
MIN_HASHES = 5

_MIN_BITS = 64

Level = tuple[int, Broadcast]  # (number of hash functions, bitset as a byte array)


class CascadeTooLarge(RuntimeError):
    """Raised when the cascade would exceed the broadcast size limit."""


def key_digest(key: Column) -> Column:
    """Return the 128-bit digest that identifies a key in a cascade."""
    return F.struct(
        F.xxhash64(F.lit(1), key).alias("high"), F.xxhash64(F.lit(2), key).alias("low")
    )


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> list[Level]:
    """Build the levels that separate members from non-members. Both inputs need a ``digest``.

    ``universe`` may contain duplicates and members. It is scanned twice and never shuffled: the
    first level is sized to produce about as many false positives as there are members.
    """
    included = materialize(members.select("digest").distinct(), "listed-keys")
    excluded, levels = universe.select("digest"), []
    while n_included := included.count():
        n_hashes = MIN_HASHES
        if not levels:
            n_excluded = excluded.agg(F.approx_count_distinct("digest.high")).first()[0]
            n_hashes = max(n_hashes, (n_excluded // n_included).bit_length())
        n_bytes = (
            math.ceil(max(_MIN_BITS, n_included * n_hashes / math.log(2)) / 64) * 8
        )
        if (max_bytes := max_bytes - n_bytes) < 0:
            raise CascadeTooLarge(
                f"A level for {n_included} keys needs {n_bytes} more bytes"
            )
        bits = _build_bloom_filter(included, len(levels), n_hashes, n_bytes)
        levels.append((n_hashes, included.sparkSession.sparkContext.broadcast(bits)))

        # Odd levels store members, so their excluded keys must be classified as non-members.
        predicted_member = cascade_contains(levels, F.array("digest"))[0]
        false_positives = excluded.filter(predicted_member == (len(levels) % 2 == 1))
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                included, "digest", "left_anti"
            )
        included, excluded = materialize(false_positives, "mistaken-keys"), included
    return levels


def cascade_contains(levels: Sequence[Level], digests: Column) -> Column:
    """Test each digest in an array for membership. Keys must be in the cascade's universe."""
    levels = tuple(levels)

    @F.arrow_udf("array<boolean>")
    def in_cascade(digest_lists: pa.Array) -> pa.Array:
        flat_digests = digest_lists.flatten()
        levels_matched = np.zeros(len(flat_digests), np.int32)
        for depth, (n_hashes, broadcast_bits) in enumerate(levels):
            active = np.flatnonzero(levels_matched == depth)
            bits = broadcast_bits.value
            positions = _bit_positions(
                flat_digests.take(active), depth, n_hashes, len(bits)
            )
            levels_matched[active] += (bits[positions >> 3] >> (positions & 7) & 1).all(
                axis=1
            )
        return to_list_array(
            digest_lists.value_lengths().to_numpy(), levels_matched % 2 == 1
        )

    return in_cascade(digests)


def _build_bloom_filter(
    keys: DataFrame, depth: int, n_hashes: int, n_bytes: int
) -> np.ndarray:
    """Build one level's bitset. Only the aggregated 64-bit words are collected to the driver."""

    @F.arrow_udf("array<bigint>")
    def bit_positions_udf(digests: pa.Array) -> pa.Array:
        positions = _bit_positions(digests, depth, n_hashes, n_bytes)
        return to_list_array(np.full(len(digests), n_hashes), positions.ravel())

    nonzero_words = (
        keys.select(F.explode(bit_positions_udf("digest")).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_bytes // 8, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def _bit_positions(
    digests: pa.StructArray, depth: int, n_hashes: int, n_bytes: int
) -> np.ndarray:
    high, low = (half.to_numpy().view(np.uint64)[:, None] for half in digests.flatten())
    salts = (
        np.arange(64 * depth + 1, 64 * depth + n_hashes + 1, dtype=np.uint64)
        * GOLDEN_GAMMA
    )
    return (mix64(mix64(high + salts) + low) % np.uint64(8 * n_bytes)).view(np.int64)
