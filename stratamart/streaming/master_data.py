"""Streaming jobs for customer records and product versions that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.incremental.products import ProductHistory
from stratamart.plans.cleaning import get_latest_customer_records, standardize_customers
from stratamart.schemas import BRONZE, CLEANED, CUSTOMERS, layout
from stratamart.sources.tables import UpsertTable
from stratamart.streaming.job import MicroBatchJob


class LatestCustomersStream(MicroBatchJob):
    """Maintains one cleaned row per customer ID, based on the latest raw record seen so far.

    The raw record is stored too, because ties with later arrivals are broken on raw values.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = layout(CLEANED[CUSTOMERS], raw=BRONZE[CUSTOMERS])
        self.table = UpsertTable(spark, path, schema, F.col("cst_id"))
        super().__init__(self.table.log)

    def result(self) -> DataFrame:
        return self.table.read().drop("raw")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*BRONZE[CUSTOMERS].names)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_customer_records(
            batch_df.union(self.table.matching(batch_df).select("raw.*"))
        )
        self.table.upsert(
            standardize_customers(latest_df.withColumn("raw", F.struct("*"))), batch_id
        )


class ProductHistoryStream(MicroBatchJob):
    """Maintains product validity ranges, correcting end dates when a version arrives late."""

    def __init__(self, spark: SparkSession, path: str):
        self.history = ProductHistory(spark, path)
        super().__init__(self.history.log)

    def result(self) -> DataFrame:
        return self.history.versions()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.add(batch_df, batch_id)
