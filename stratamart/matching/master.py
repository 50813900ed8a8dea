"""Consolidate each customer's accounts and ERP rows into a single master record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart import schemas
from stratamart.functions.numbers import total
from stratamart.functions.text import MISSING
from stratamart.matching.identity import (
    group_linked_ids,
    link_by_name,
    link_by_customer_number,
)
from stratamart.operators.joins import join_on
from stratamart.plans.star import CUSTOMER_SORT_COLUMNS, StarSchema
from stratamart.sources.versions import VersionLog

SURVIVORSHIP_COLUMNS = [
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
]


class CustomerMaster:
    """Master records and the customer-to-master id mapping, published together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = VersionLog(spark, folder)

    def build(self, records: DataFrame, star: StarSchema, max_edits: int) -> None:
        """Build and publish the master, merging ids by raw customer number or fuzzy name match."""
        customer_tables = star.silver(schemas.CUSTOMERS), star.silver(
            schemas.DEMOGRAPHICS
        )
        groups = group_linked_ids(
            records,
            link_by_customer_number(records).union(
                link_by_name(*customer_tables, max_edits)
            ),
        )
        with self.log.publishing() as folder:
            id_map = groups.select("customer_id", F.col("group_id").alias("master_id"))
            id_map.write.parquet(f"{folder}/id_map")
            id_map = self.spark.read.schema(id_map.schema).parquet(f"{folder}/id_map")
            _build_master_records(id_map, star).write.parquet(f"{folder}/records")

    def records(self) -> DataFrame:
        """Return the account count, latest known attributes and sales totals per ``master_id``."""
        return self._read("records")

    def id_map(self) -> DataFrame:
        """Return the mapping from ``customer_id`` to ``master_id``."""
        return self._read("id_map")

    def _read(self, table: str) -> DataFrame:
        latest = self.log.latest()
        if latest is None:
            raise FileNotFoundError(f"No customer master is stored in {self.log.path}")
        return self.spark.read.parquet(f"{latest.folder}/{table}")


def _build_master_records(id_map: DataFrame, star: StarSchema) -> DataFrame:
    # Latest first, with ties broken in surrogate key order without having to compute the keys.
    precedence = F.struct(
        F.isnull("create_date"), -F.unix_date("create_date"), *CUSTOMER_SORT_COLUMNS
    )

    def select_surviving_value(column: str) -> Column:
        has_value = ~F.col(column).cast("string").isin("", MISSING)
        return F.min_by(column, F.when(has_value, precedence)).alias(column)

    attributes = (
        join_on(star.customers, id_map, ["customer_id"], "inner")
        .groupBy("master_id")
        .agg(*map(select_surviving_value, SURVIVORSHIP_COLUMNS))
    )
    measures = {"line_count": F.count("*"), "sales_amount": total("sales_amount")}
    sales = star.lines.groupBy("customer_id").agg(
        *[m.alias(name) for name, m in measures.items()]
    )
    totals = (
        join_on(id_map, sales, ["customer_id"], "left")
        .groupBy("master_id")
        .agg(
            F.count("*").alias("accounts"),
            *[total(name).alias(name) for name in measures],
        )
    )
    joined = totals.join(attributes, "master_id", "left")
    return joined.select("master_id", "accounts", *SURVIVORSHIP_COLUMNS, *measures)
