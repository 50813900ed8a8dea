"""Equi-joins that stay parallel when join keys are skewed.

Adaptive query execution splits a skewed left partition, but only if both sides of the join come
directly from a shuffle. A side that was just grouped by the join key needs no shuffle, which
silently disables skew handling. Null-safe equality partitions by an expression derived from the
key and so always forces a shuffle; every join here uses it. Entire tables never get a broadcast
hint, since Spark broadcasts a side once it measures it as small. Only hot key rows and key
filters, whose size is bounded, are broadcast explicitly.

Spark cannot split the right side of a left join, so lookups that may have heavily duplicated
keys are salted here.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.functions.numbers import integer_divide
from stratamart.functions.text import normalize_key, is_string_column
from stratamart.operators.copies import COPY_COUNT_COLUMN, copy_count
from stratamart.session import get_shuffle_partitions
from stratamart.sources.files import size_in_bytes

ROWS_PER_PART = 1_000
MAX_SALT_BUCKETS = 1_024
# After salting this many of the most skewed keys, any other key is a small part of a task's load.
SALTED_KEYS_PER_TASK = 16
MAX_SALTED_KEYS = 1 << 16

# Size limit for a lookup's hot key rows, and the estimated row size excluding string data.
FREQUENT_BYTES = 256 << 20
ROW_BYTES = 64
# A broadcast join fans out base rows within their task, so keys with more matches are shuffled.
MAX_FREQUENT_MATCHES = 16

# Spark is left free to broadcast inputs whose files total at most this size.
TINY_FILE_BYTES = 1 << 20

# Bloom filter size in 64-bit words, and the number of bits each key sets in its word.
FILTER_WORDS = 1 << 20
FILTER_BITS = 3


@dataclass(frozen=True)
class Lookup:
    """Columns to fetch from ``table`` by joining its ``key`` to the base's ``base_key``.

    ``salt`` names one of the columns that is unique per row. If set, keys with thousands of rows
    in the table are split across tasks. Skewed keys are detected from ``sized_by``, if given:
    rows, or counted rows, that have the same keys but are cheaper to read.

    ``frequent`` holds all of the table's rows for the keys selected by ``hot_key_rows``. They
    are broadcast, and only base rows with other keys are shuffled. The base is then read twice.
    """

    table: DataFrame
    base_key: str
    key: str
    columns: Sequence[str]
    salt: str | None = None
    sized_by: DataFrame | None = None
    frequent: DataFrame | None = None


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on columns with the same names."""
    renamed = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), join_conditions, how).drop(
        *renamed.values()
    )


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a side that grows with the data.

    Spark can mistake a few columns of a large compressed file for a small table and, depending on
    the session's broadcast threshold, send all rows to every task. Tiny inputs get no hint.
    """
    cumulative_sizes = accumulate(
        size_in_bytes(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    return (
        df.hint("merge")
        if any(size > TINY_FILE_BYTES for size in cumulative_sizes)
        else df
    )


def bloom_filter_join(
    left: DataFrame, right: DataFrame, key: str, how: str
) -> DataFrame:
    """Perform a semi or anti ``join_on``, optimized for a left side with few matching rows.

    A Bloom filter of the right keys rules out most left rows without a shuffle. Only possible
    matches are shuffled and compared, so a saturated filter is slower but never changes the result.
    """
    key_hash = F.xxhash64(F.col(key).try_cast(left.schema[key].dataType))
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function("shiftleft", one, F.hash(key_hash, F.lit(n)))
        for n in range(FILTER_BITS)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = left.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = join_on(
        probed.filter(might_match).select(*left.columns), right, [key], how
    )
    if how == "left_semi":
        return joined
    return probed.filter(~might_match).select(*left.columns).unionByName(joined)


def enrich(base: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Add each lookup's columns to the base rows, with nulls for unmatched rows.

    String keys ignore case and trailing spaces, and null keys never match. Duplicate lookup keys
    fan out the base row. If a lookup has counted rows, so does the result.
    """
    for lookup in lookups:
        base = _join_lookup(base, lookup, how)
    return base


def hot_key_rows(base: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the lookup rows for the most frequent keys in ``base``; materialize them before use.

    A key is selected if its fraction of the base rows is at least the fraction of
    ``FREQUENT_BYTES`` its rows occupy. The fractions sum to one, so the result always fits.
    """
    table = lookup.table.select(lookup.key, *lookup.columns).filter(
        F.isnotnull(lookup.key)
    )
    string_columns = [
        column for column in table.columns if is_string_column(table, column)
    ]
    estimated_bytes = F.sum(
        F.octet_length(F.concat_ws("", *string_columns)) + ROW_BYTES
    )
    lookup_rows = table.withColumn("_match", normalize_key(table, lookup.key))
    key_sizes = lookup_rows.groupBy("_match").agg(
        estimated_bytes.alias("_bytes"), F.count("*").alias("_rows")
    )
    key_counts = base.groupBy(
        normalize_key(base, lookup.base_key).alias("_match")
    ).count()
    row_fraction = F.try_divide("count", key_counts.agg(F.sum("count")).scalar())
    hot_keys = (
        join_on(key_counts, key_sizes, ["_match"], "inner")
        .filter(F.col("_rows") <= MAX_FREQUENT_MATCHES)
        .filter(F.col("_bytes") <= row_fraction * FREQUENT_BYTES)
    )
    return join_on(lookup_rows, hot_keys, ["_match"], "left_semi").drop("_match")


def distinct_keys(df: DataFrame, key: str, out: str) -> DataFrame:
    """Return the distinct non-null values of a key, normalized for comparison."""
    return (
        df.filter(F.isnotnull(key)).select(normalize_key(df, key).alias(out)).distinct()
    )


def flag_key_exists(
    base: DataFrame, base_key: str, table: DataFrame, key: str, out: str
) -> DataFrame:
    """Flag whether each row's key exists in ``table``, without duplicating rows."""
    existing_keys = distinct_keys(table, key, "_known").withColumn(out, F.lit(True))
    flagged = enrich(
        base, Lookup(hint_sort_merge(existing_keys), base_key, "_known", [out])
    )
    return flagged.withColumn(out, F.isnotnull(out))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one task."""
    return join_on(df, df.groupBy(*keys).agg(*aggregates), keys, "left")


def salted_key_limits(spark: SparkSession) -> tuple[int, int]:
    """Return the maximum number of keys to salt and the number of maps to hash them into.

    Map lookups in Spark are linear scans, so a single large map would slow down every row.
    """
    max_keys = min(
        MAX_SALTED_KEYS, SALTED_KEYS_PER_TASK * get_shuffle_partitions(spark)
    )
    return max_keys, math.isqrt(max_keys)


def _join_lookup(base: DataFrame, lookup: Lookup, how: str) -> DataFrame:
    table = lookup.table
    count_columns = (
        [F.col(COPY_COUNT_COLUMN).alias("_matches")]
        if COPY_COUNT_COLUMN in table.columns
        else []
    )

    def prepare_lookup(df: DataFrame) -> DataFrame:
        return df.filter(F.isnotnull(lookup.key)).select(
            normalize_key(df, lookup.key).alias("_match"),
            *lookup.columns,
            *count_columns,
        )

    def shuffle_join(df: DataFrame) -> DataFrame:
        if lookup.salt:
            return _salted_join(df, prepare_lookup(table), lookup, how)
        return join_on(df, prepare_lookup(table), ["_match"], how)

    left = base.withColumn("_match", normalize_key(base, lookup.base_key))
    if lookup.frequent is None:
        joined = shuffle_join(left)
    else:
        hot_lookup = prepare_lookup(lookup.frequent)
        # Spark would push an anti join below the base's own joins, and shuffle for those twice.
        hot_keys = (
            hot_lookup.select("_match").distinct().withColumn("_frequent", F.lit(True))
        )
        cold_rows = join_on(left, F.broadcast(hot_keys), ["_match"], "left").filter(
            F.isnull("_frequent")
        )
        hot_joined = join_on(left, F.broadcast(hot_lookup), ["_match"], "inner")
        joined = hot_joined.unionByName(shuffle_join(cold_rows.drop("_frequent")))
    if count_columns:
        joined = joined.withColumn(
            COPY_COUNT_COLUMN, copy_count(base) * F.coalesce("_matches", F.lit(1))
        )
    return joined.drop("_match", "_matches")


def _salted_join(
    left: DataFrame, right: DataFrame, lookup: Lookup, how: str
) -> DataFrame:
    """Join on ``_match``. For skewed keys, right rows are hashed into salt buckets and left rows
    are replicated to every bucket; all other rows are shuffled once, with a null bucket.
    """
    salt = lookup.salt
    sizing_df = lookup.table if lookup.sized_by is None else lookup.sized_by
    row_count = F.sum(copy_count(sizing_df))
    target_buckets = F.least(
        integer_divide(row_count, ROWS_PER_PART), F.lit(MAX_SALT_BUCKETS)
    )
    max_keys, num_maps = salted_key_limits(left.sparkSession)

    def get_map_index(key: Column) -> Column:
        # Cast to string so that equal keys of different integer types have the same hash.
        return F.pmod(F.hash(key.cast("string")), F.lit(num_maps))

    def build_map(index: Column) -> Column:
        return F.map_from_entries(
            F.filter("keys", lambda entry: get_map_index(entry["_match"]) == index)
        )

    bucket_count_maps = (
        sizing_df.filter(F.isnotnull(lookup.key))
        .groupBy(normalize_key(sizing_df, lookup.key).alias("_match"))
        .agg(target_buckets.alias("parts"), row_count.alias("rows"))
        .filter(F.col("parts") > 1)
        .orderBy(F.desc("rows"), "_match")
        .limit(max_keys)
        .agg(F.collect_list(F.struct("_match", "parts")).alias("keys"))
        .select(F.transform(F.sequence(F.lit(0), F.lit(num_maps - 1)), build_map))
    )
    num_buckets = F.try_element_at(
        F.get(bucket_count_maps.scalar(), get_map_index(F.col("_match"))), "_match"
    )
    joined = join_on(
        left.withColumn(
            "_part", F.explode_outer(F.sequence(F.lit(0), num_buckets - 1))
        ),
        right.withColumn("_part", F.pmod(F.xxhash64(salt), num_buckets)),
        ["_match", "_part"],
        how,
    )
    return joined.filter(F.isnull("_part") | F.isnotnull(salt)).drop("_part")
