"""Change feed between two silver snapshots, so consumers can avoid a full reload."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart import schemas
from stratamart.functions.text import normalize_key
from stratamart.operators.copies import COPY_COUNT_COLUMN, expand_counted_rows
from stratamart.operators.joins import join_on
from stratamart.operators.rows import labelled, union_by_name
from stratamart.session import run_concurrently
from stratamart.sources.parquet import TableReader
from stratamart.sources.tables import store

ADDED, REMOVED = "added", "removed"

# Maps each entity to its table and the key column used to aggregate its changes.
ENTITIES = {
    "customer": (schemas.CUSTOMERS, "cst_id"),
    "product": (schemas.PRODUCTS, "prd_key"),
    "order": (schemas.SALES, "sls_ord_num"),
}


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added and removed rows with a ``change`` column; duplicates cancel one-to-one."""
    signed_df = old.withColumn("_sign", F.lit(-1)).unionByName(
        new.withColumn("_sign", F.lit(1))
    )
    net_count = F.col("_net")
    change = F.when(net_count > 0, ADDED).otherwise(REMOVED).alias("change")
    diff_df = (
        signed_df.groupBy(*old.columns)
        .agg(F.sum("_sign").alias("_net"))
        .filter(net_count != 0)
    )
    return expand_counted_rows(
        diff_df.select(*old.columns, change, F.abs(net_count).alias(COPY_COUNT_COLUMN))
    )


def write_change_feed(
    old: TableReader,
    new: TableReader,
    folder: str,
    unshared: Mapping[str, tuple[DataFrame, DataFrame]] | None = None,
) -> DataFrame:
    """Write each entity's changed rows under ``folder`` and return change counts per key.

    The load time is excluded from the comparison, so reloading a row does not count as a change.

    Two versions of a stored table share most of their rows, which cancel out in the diff.
    ``unshared`` maps each table to its remaining (old, new) rows, so only those are shuffled.
    """

    def write_entity_changes(entity: str, table: str, key: str) -> DataFrame:
        diff_inputs = (unshared or {}).get(table) or (old(table), new(table))
        old_df, new_df = (
            df.select(*schemas.CLEANED[table].names) for df in diff_inputs
        )
        changes_df = store(changed_rows(old_df, new_df), f"{folder}/{entity}")
        return labelled(
            _count_changes_per_key(changes_df, old(table), key), entity=entity
        )

    write_tasks = [
        partial(write_entity_changes, entity, *source)
        for entity, source in ENTITIES.items()
    ]
    return union_by_name(
        run_concurrently(old(schemas.CUSTOMERS).sparkSession, *write_tasks)
    )


def _count_changes_per_key(
    changes_df: DataFrame, old_df: DataFrame, key: str
) -> DataFrame:
    key_value = normalize_key(old_df, key).cast("string").alias("key_value")
    change = F.col("change")
    counts = [
        F.count_if(change == kind).alias(f"{kind}_rows") for kind in (ADDED, REMOVED)
    ]
    old_count = F.coalesce("count", F.lit(0))
    return join_on(
        changes_df.groupBy(key_value).agg(*counts),
        old_df.groupBy(key_value).count(),
        ["key_value"],
        "left",
    ).select(
        "key_value",
        old_count.alias("old_rows"),
        (old_count + F.col("added_rows") - F.col("removed_rows")).alias("new_rows"),
        "added_rows",
        "removed_rows",
    )
