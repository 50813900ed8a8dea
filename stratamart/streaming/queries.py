"""Entry points that run each streaming job over all available files in a folder.

If ``path`` is given, the job stores its table there and resumes from it on later runs.
Otherwise it starts fresh in a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratamart import schemas
from stratamart.plans.star import StarSchema
from stratamart.plans.warehouse import Warehouse
from stratamart.session import new_scratch_folder
from stratamart.sources.archive import unpack_archive, unpacked_source_path
from stratamart.sources.csv_extracts import stream_lines
from stratamart.sources.parquet import read_table, stream_table
from stratamart.streaming.ingest import BronzeStream, FactStream
from stratamart.streaming.master_data import LatestCustomersStream, ProductHistoryStream
from stratamart.streaming.sales import (
    DailySalesStream,
    OrderTotalsStream,
    SalesQualityStream,
)


def stream_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived CSV files into the bronze sales table, loading each file exactly once."""
    archive_df = read_table(spark, data_dir, schemas.EXTRACT_LINES)
    landing_dir = unpack_archive(
        archive_df, new_scratch_folder(spark, "extracts"), [schemas.SALES]
    )
    job = BronzeStream(Warehouse.scratch(spark).bronze, schemas.SALES)
    return job.catch_up(
        stream_lines(spark, unpacked_source_path(landing_dir, schemas.SALES))
    )


def stream_fact_sales(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build the sales fact table by cleaning incoming lines and looking up their dimension keys."""
    star = StarSchema.over_folder(spark, data_dir)
    job = FactStream(spark, path or new_scratch_folder(spark, "fact"), star)
    return job.catch_up(stream_table(spark, data_dir, schemas.SALES))


def stream_latest_customers(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert the latest records from full and daily extracts into the cleaned customer table."""
    full_df = stream_table(spark, data_dir, schemas.CUSTOMERS)
    daily_df = stream_table(spark, data_dir, schemas.CUSTOMER_DELTA).drop(
        "extract_date"
    )
    job = LatestCustomersStream(spark, path or new_scratch_folder(spark, "customers"))
    return job.catch_up(full_df.unionByName(daily_df))


def stream_product_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Update the product history from versions that may arrive out of order."""
    job = ProductHistoryStream(spark, path or new_scratch_folder(spark, "products"))
    return job.catch_up(stream_table(spark, data_dir, schemas.PRODUCTS))


def stream_daily_sales(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Aggregate daily revenue per product category, including arbitrarily late sales lines."""
    star = StarSchema.over_folder(spark, data_dir)
    job = DailySalesStream(
        spark, path or new_scratch_folder(spark, "daily-sales"), star
    )
    return job.catch_up(stream_table(spark, data_dir, schemas.SALES))


def stream_order_totals(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Update each order's total and shipping status from daily extracts that replace orders."""
    job = OrderTotalsStream(spark, path or new_scratch_folder(spark, "orders"))
    return job.catch_up(stream_table(spark, data_dir, schemas.SALES_DELTA))


def stream_sales_quality(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Count late, undated, repaired and orphaned sales lines per extract date."""
    customers_df = read_table(spark, data_dir, schemas.CUSTOMERS)
    products_df = read_table(spark, data_dir, schemas.PRODUCTS)
    job = SalesQualityStream(
        spark, path or new_scratch_folder(spark, "quality"), customers_df, products_df
    )
    return job.catch_up(stream_table(spark, data_dir, schemas.SALES_DELTA))
