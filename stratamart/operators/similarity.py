"""Exact edit-distance similarity join that avoids comparing all pairs within a block.

Any two strings within the edit distance are guaranteed to share a signature. An equi-join on the
signature generates candidate pairs, and the distance is computed only for those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions.numbers import integer_divide
from stratamart.operators.rows import spread

# Deletion signatures are highly selective but grow polynomially, so longer strings use segments.
MAX_DELETION_TEXT_LENGTH = 32


def find_similar_text_pairs(
    df: DataFrame, blocking_keys: Sequence[str], column: str, max_distance: int
) -> DataFrame:
    """Return each block's pairs ``text_a`` < ``text_b`` with ``distance`` up to ``max_distance``."""
    text = F.col(column)
    signatures = F.array_union(
        _deletion_signatures(text, max_distance),
        _segment_signatures(text, max_distance),
    )
    signatures_df = (
        df.select(*blocking_keys, column)
        .distinct()
        .transform(spread, *blocking_keys, column)
        .withColumn("_signature", F.explode(signatures))
        .withColumn("_signature", F.xxhash64("_signature"))
    )
    left_df, right_df = (
        signatures_df.withColumnRenamed(column, name) for name in ("text_a", "text_b")
    )
    distance = F.levenshtein("text_a", "text_b", max_distance)
    return (
        # The merge hint prevents broadcasting a small table that explodes into many signatures.
        left_df.join(right_df.hint("merge"), [*blocking_keys, "_signature"])
        .filter((F.col("text_a") < F.col("text_b")) & (distance >= 0))
        .select(*blocking_keys, "text_a", "text_b", distance.alias("distance"))
        .distinct()
    )


def _deletion_signatures(text: Column, max_distance: int) -> Column:
    """Return all variants of a short string with up to ``max_distance`` characters deleted."""

    def generate_deletions(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions, lambda position: F.overlay(variant, F.lit(""), position, 1)
        )

    variants = F.array(text)
    for _ in range(max_distance):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return F.when(F.length(text) <= MAX_DELETION_TEXT_LENGTH, variants).otherwise(
        F.array()
    )


def _segment_signatures(text: Column, max_distance: int) -> Column:
    """Return signatures for pairs whose longer string exceeds ``MAX_DELETION_TEXT_LENGTH``.

    If the longer string is split into ``max_distance`` + 1 segments, at least one appears unedited
    in the other string, shifted by at most ``max_distance`` positions. Each string therefore emits
    the substrings at and around every segment offset, for each possible match length >= its own.
    """
    num_segments = max_distance + 1

    def build_length_signatures(length: Column) -> Column:
        size = integer_divide(length, num_segments).cast("int")

        def build_shifted_signatures(segment: Column) -> Column:
            starts = F.sequence(
                F.greatest(segment * size - max_distance, F.lit(0)),
                segment * size + max_distance,
            )
            return F.transform(
                starts,
                lambda start: F.concat_ws(
                    ":", length, segment, F.substr(text, start + 1, size)
                ),
            )

        return F.flatten(
            F.transform(F.lit(list(range(num_segments))), build_shifted_signatures)
        )

    lengths = F.sequence(F.length(text), F.length(text) + max_distance)
    candidate_lengths = F.filter(
        lengths, lambda length: length > MAX_DELETION_TEXT_LENGTH
    )
    return F.flatten(F.transform(candidate_lengths, build_length_signatures))
