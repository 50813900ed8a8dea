"""Append-only streams: CSV files into a bronze table, and sales lines into the fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stratamart.plans.cleaning import clean_sales
from stratamart.plans.star import FACT_SCHEMA, StarSchema, best_sellers, build_fact
from stratamart.schemas import SALES
from stratamart.session import run_concurrently
from stratamart.sources import files
from stratamart.sources.catalog import LandingLayer
from stratamart.sources.tables import store_once
from stratamart.streaming.job import MicroBatchJob, StreamJob


class BronzeStream(MicroBatchJob):
    """Appends ``csv_extracts.stream_lines`` output to a bronze table, quarantining invalid lines.

    Streamed rows are added on top of the last full load; the next full load overwrites both.
    """

    def __init__(self, bronze: LandingLayer, table: str):
        super().__init__(bronze.log(table))
        self.bronze, self.table = bronze, table
        bronze.declare(table)

    def result(self) -> DataFrame:
        return self.bronze.read(self.table)

    def quarantine(self) -> DataFrame:
        """Return the table's rejected lines with their position and rejection reason."""
        return self.bronze.quarantine(self.table)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bronze.append_lines(self.table, batch_df, batch_id)


class FactStream(StreamJob):
    """Cleans raw sales lines and appends them to a fact table with their dimension keys.

    The dimensions are snapshotted alongside the fact table on first setup and reused on restart, so
    surrogate keys stay stable across batches even if the star schema is reloaded. Best-selling
    products are snapshotted too: their sales lines resolve to the same keys without a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, star: StarSchema):
        super().__init__(path)
        self.spark = spark
        self.dim_customers, self.dim_products = run_concurrently(
            spark,
            partial(store_once, star.dim_customers, f"{path}/dim_customers"),
            partial(store_once, star.dim_products, f"{path}/dim_products"),
        )
        best_sellers_df = best_sellers(star.silver(SALES), self.dim_products)
        self._popular = store_once(best_sellers_df, f"{path}/best_sellers")
        self._fact_folder = files.make_folder(spark, f"{path}/fact_sales")

    def result(self) -> DataFrame:
        return self.spark.read.schema(FACT_SCHEMA).parquet(self._fact_folder)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        fact_df = build_fact(
            clean_sales(stream_df), self.dim_products, self.dim_customers, self._popular
        )
        return fact_df.writeStream.format("parquet").option("path", self._fact_folder)
