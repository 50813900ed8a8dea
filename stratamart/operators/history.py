"""SCD Type 2 histories: validity ranges with inclusive dates, where a null end is open-ended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.functions.text import normalize_key
from stratamart.operators.dedupe import first_per_key, shard


def add_end_dates(
    df: DataFrame, keys: Sequence[str], start: str, out: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Set ``out`` to the day before the key's next version starts, or null for the last version.

    Versions are ordered by ``start``, then ``tiebreakers``, nulls first. A version superseded on
    the same day ends the day before its own start, which can be determined within one shard.
    Only the last version per shard and day enters the per-key window, so that window's size is
    bounded by the number of days and shards, regardless of how many rows the key has.
    """
    normalized_keys = [normalize_key(df, column) for column in keys]
    shard_window = Window.partitionBy(*normalized_keys, start, "_shard").orderBy(
        start, *tiebreakers
    )
    superseded_salt = F.when(F.col("_replaced"), F.struct(start, "_shard"))
    key_window = Window.partitionBy(*normalized_keys, superseded_salt).orderBy(
        start, *tiebreakers
    )
    next_start = F.when(F.col("_replaced"), F.col(start)).otherwise(
        F.lead(start).over(key_window)
    )
    return (
        df.withColumn("_shard", shard())
        .withColumn("_replaced", F.lead("_shard").over(shard_window).isNotNull())
        .withColumn(out, F.date_sub(next_start, 1))
        .drop("_shard", "_replaced")
    )


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Return the current versions, whose end date is null."""
    return df.filter(F.isnull(end))


def daily_versions(
    df: DataFrame, keys: Sequence[str], start: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return one row per key and start date, with its ``version_no`` and ``valid_to``.

    Rows are deduplicated per day first, so a key's window is bounded by the number of days.
    """
    key_window = Window.partitionBy(*[normalize_key(df, key) for key in keys]).orderBy(
        start
    )
    return first_per_key(df, [*keys, start], tiebreakers).withColumns(
        {
            "version_no": F.row_number().over(key_window),
            "valid_to": F.date_sub(F.lead(start).over(key_window), 1),
        }
    )


def join_as_of(
    events: DataFrame,
    event_key: str,
    event_date: str,
    changes: DataFrame,
    key: str,
    start: str,
) -> DataFrame:
    """Add to each event the value columns of its key's latest change on or before the event date.

    Among same-day changes, the one with the greatest values is used. Each event is returned
    exactly once, with nulls if no change precedes it. Changes are grouped into one page per key
    and calendar quarter, so an event is compared with its key's pages and at most 92 changes.
    """
    value_columns = [column for column in changes.columns if column not in (key, start)]
    pages = (
        changes.filter(F.isnotnull(key) & F.isnotnull(start))
        .transform(
            first_per_key,
            [key, start],
            [F.desc_nulls_last(column) for column in value_columns],
        )
        .groupBy(
            normalize_key(changes, key).alias("_page_key"), F.trunc(start, "quarter")
        )
        .agg(
            F.min(start).alias("_from"),
            F.sort_array(F.collect_list(F.struct(start, *value_columns))).alias(
                "_page"
            ),
        )
        .withColumn(
            "_to",
            F.lead("_from").over(Window.partitionBy("_page_key").orderBy("_from")),
        )
    )
    join_conditions = [
        normalize_key(events, event_key).eqNullSafe(F.col("_page_key")),
        F.col(event_date) >= F.col("_from"),
        F.isnull("_to") | (F.col(event_date) < F.col("_to")),
    ]
    effective_changes = F.filter(
        "_page", lambda change: change[start] <= F.col(event_date)
    )
    return (
        events.join(pages, join_conditions, "left")
        .withColumn("_change", F.try_element_at(effective_changes, F.lit(-1)))
        .select(
            *events.columns,
            *[F.col("_change")[column].alias(column) for column in value_columns],
        )
    )
