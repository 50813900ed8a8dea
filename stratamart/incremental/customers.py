"""The stored customer table, its SCD Type 2 history and its stable surrogate keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.operators.cleansing import add_load_time
from stratamart.operators.history import daily_versions
from stratamart.operators.joins import distinct_keys, flag_key_exists, hint_sort_merge
from stratamart.operators.numbering import add_surrogate_key
from stratamart.operators.rows import drop_null_keys
from stratamart.plans.cleaning import (
    CUSTOMER_TIEBREAKERS,
    clean_customers,
    standardize_customers,
)
from stratamart.schemas import BIGINT, CUSTOMERS, INT, LOAD_TIME_COLUMN, SILVER, layout
from stratamart.sources.tables import AppendTable, UpsertTable


class CustomerTable(UpsertTable):
    """One cleaned row per customer id, with the timestamp of the load that wrote it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SILVER[CUSTOMERS], F.col("cst_id"))

    def merge(
        self, raw_df: DataFrame, load_time: datetime, progress: int | None = None
    ) -> None:
        """Upsert raw records, updating an existing id only if the create date is later."""
        stored_df = (
            self.read()
            .select("cst_id", "cst_create_date")
            .toDF("stored_id", "stored_date")
        )
        create_date = F.col("cst_create_date")
        stale_condition = [
            F.col("cst_id") == F.col("stored_id"),
            create_date.isNull() | (create_date <= F.col("stored_date")),
        ]
        upserts_df = clean_customers(raw_df).join(
            hint_sort_merge(stored_df), stale_condition, "left_anti"
        )
        self.upsert(add_load_time(upserts_df, LOAD_TIME_COLUMN, load_time), progress)

    def with_change_types(self, since: int) -> DataFrame:
        """Label every row 'inserted', 'updated' or 'unchanged' relative to version ``since``."""
        old_df, (_, upserted_df) = self.read(since), self.changes_between(
            since, self.log.number
        )
        change_type = F.when(F.col("known"), "updated").otherwise("inserted")
        changed_df = flag_key_exists(
            upserted_df, "cst_id", old_df, "cst_id", "known"
        ).select(*upserted_df.columns, change_type.alias("change_type"))
        unchanged_df = old_df.join(hint_sort_merge(upserted_df), "cst_id", "left_anti")
        return changed_df.unionByName(
            unchanged_df.withColumn("change_type", F.lit("unchanged"))
        )


class CustomerKeyMap(AppendTable):
    """Stable surrogate keys that keep stored facts valid as new customers arrive."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, layout(customer_id=BIGINT, customer_key=BIGINT, first_load=INT)
        )

    def extend(self, raw_df: DataFrame, load_number: int) -> None:
        """Assign the next available surrogate keys to unmapped customer ids, in id order."""
        stored_df = self.read()
        ids_df = distinct_keys(raw_df, "cst_id", "customer_id")
        new_df = add_surrogate_key(
            ids_df.join(stored_df, "customer_id", "left_anti"), ["customer_id"], "place"
        )
        key_offset = stored_df.agg(F.count("*")).scalar()
        columns = {
            "customer_key": key_offset + F.col("place"),
            "first_load": F.lit(load_number),
        }
        self.append(new_df.withColumns(columns))


def build_customer_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one cleaned version per customer id and create date."""
    valid_df = drop_null_keys(raw_df, ["cst_id"])
    versions_df = daily_versions(
        valid_df, ["cst_id"], "cst_create_date", CUSTOMER_TIEBREAKERS
    )
    valid_from = F.col("cst_create_date").alias("valid_from")
    return standardize_customers(versions_df).select(
        "cst_id", "version_no", *CUSTOMER_TIEBREAKERS, valid_from, "valid_to"
    )
