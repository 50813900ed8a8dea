"""Warehouse jobs that read a folder of source tables and write to a scratch warehouse."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart import schemas
from stratamart.operators.joins import Lookup, enrich, hot_key_rows
from stratamart.operators.profiling import null_counts
from stratamart.operators.rows import labelled, union_by_name
from stratamart.plans.csv_export import CsvExport
from stratamart.plans.gold_views import WIDE_SALES
from stratamart.plans.star import StarSchema
from stratamart.plans.stored_star import (
    StarTables,
    StoredStarSchema,
    summarize_by_month,
)
from stratamart.plans.warehouse import ALL_TABLES, Warehouse
from stratamart.schemas import FULL_LOAD_TIME
from stratamart.session import materialize, new_scratch_folder
from stratamart.sources.archive import unpack_archive
from stratamart.sources.catalog import publish_view
from stratamart.sources.csv_extracts import find_invalid_lines
from stratamart.sources.parquet import make_folder_reader, read_table
from stratamart.sources.tables import store


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze customer table from CSV, leaving all values unchanged."""
    warehouse = Warehouse.scratch(spark)
    warehouse.load_bronze(
        _unpack_csv_extracts(spark, data_dir, schemas.CUSTOMERS), [schemas.CUSTOMERS]
    )
    return warehouse.bronze.read(schemas.CUSTOMERS)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze from CSV and return each table's loaded row, rejected row and null counts."""
    warehouse = Warehouse.scratch(spark)
    report = warehouse.load_bronze(_unpack_csv_extracts(spark, data_dir, *ALL_TABLES))
    return union_by_name(
        warehouse.bronze.read(result.table).agg(
            F.lit(result.table).alias("table_name"),
            F.count("*").alias("loaded_rows"),
            F.lit(result.rows.rejected).cast("bigint").alias("rejected_rows"),
            _count_null_fields(schemas.BRONZE[result.table].names),
        )
        for result in report.loads
    )


def rejected_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid archived CSV line with its location and rejection reason."""
    lines_df = read_table(spark, data_dir, schemas.EXTRACT_LINES)
    rejected_df = find_invalid_lines(lines_df, "source_name", schemas.BRONZE)
    return store(rejected_df.hint("rebalance"), new_scratch_folder(spark, "quarantine"))


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and return each table's input and output row counts, null count and load time."""
    silver = _load_warehouse(spark, data_dir, *ALL_TABLES).silver
    return union_by_name(
        silver.read(table).agg(
            F.lit(table).alias("table_name"),
            read_table(spark, data_dir, table)
            .agg(F.count("*"))
            .scalar()
            .alias("bronze_rows"),
            F.count("*").alias("silver_rows"),
            _count_null_fields(schemas.SILVER[table].names),
            F.max(schemas.LOAD_TIME_COLUMN).alias("load_time"),
        )
        for table in ALL_TABLES
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest record, with trimmed names and decoded status and gender."""
    return _load_silver_table(spark, data_dir, schemas.CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with split keys, filled costs, decoded lines and derived end dates."""
    return _load_silver_table(spark, data_dir, schemas.PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with parsed dates and repaired amounts and prices."""
    return _load_silver_table(spark, data_dir, schemas.SALES)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP demographics with CRM-format IDs, future birth dates nulled and gender decoded."""
    return _load_silver_table(spark, data_dir, schemas.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP locations with CRM-format IDs and standardized country names."""
    return _load_silver_table(spark, data_dir, schemas.LOCATIONS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP categories with the load timestamp."""
    return _load_silver_table(spark, data_dir, schemas.CATEGORIES)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of CRM customers joined to both ERP tables, with gapless surrogate keys."""
    return publish_view(
        StarSchema.over_folder(spark, data_dir).dim_customers, "dim_customers"
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of current products and their categories, with gapless surrogate keys."""
    return publish_view(
        StarSchema.over_folder(spark, data_dir).dim_products, "dim_products"
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of sales lines with their product and customer surrogate keys."""
    return publish_view(
        StarSchema.over_folder(spark, data_dir).fact_sales, "fact_sales"
    )


def preview_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary rows from the sales fact table."""
    return StarSchema.over_folder(spark, data_dir).preview_fact(count)


def publish_gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold views over stored silver and return each column's position, row and null counts."""
    warehouse = _load_warehouse(spark, data_dir, *ALL_TABLES)
    warehouse.publish_gold()
    views = {name: warehouse.gold.read(name) for name in StarTables._fields}
    return union_by_name(
        labelled(null_counts(view_df), view_name=name)
        for name, view_df in views.items()
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from CSV and return sales with the main customer and product attributes."""
    warehouse = Warehouse.scratch(spark)
    warehouse.build(_unpack_csv_extracts(spark, data_dir, *ALL_TABLES), FULL_LOAD_TIME)
    return warehouse.gold.read(WIDE_SALES)


def export_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema to CSV and read back sales with customer and product attributes."""
    star = StarSchema.over_folder(spark, data_dir)
    exported = CsvExport(spark, new_scratch_folder(spark, "csv")).write(star)
    customer_columns = ["first_name", "last_name", "birthdate"]
    product_columns = ["product_name", "category"]
    product_lookup = Lookup(
        exported.dim_products, "product_key", "product_key", product_columns
    )
    hot_products_df = materialize(
        hot_key_rows(exported.fact_sales, product_lookup), "best-sellers"
    )
    return enrich(
        exported.fact_sales,
        Lookup(
            exported.dim_customers, "customer_key", "customer_key", customer_columns
        ),
        replace(product_lookup, frequent=hot_products_df),
    )


def store_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star schema with facts partitioned by month and return a monthly sales summary."""
    stored_star = StoredStarSchema(spark, new_scratch_folder(spark, "star"))
    return summarize_by_month(
        stored_star.store(StarSchema.over_folder(spark, data_dir))
    )


def _unpack_csv_extracts(spark: SparkSession, data_dir: str, *sources: str) -> str:
    lines_df = read_table(spark, data_dir, schemas.EXTRACT_LINES)
    return unpack_archive(lines_df, new_scratch_folder(spark, "extracts"), sources)


def _load_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.load_silver(
        FULL_LOAD_TIME, tables, bronze=make_folder_reader(spark, data_dir)
    )
    return warehouse


def _load_silver_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return _load_warehouse(spark, data_dir, table).silver.read(table)


def _count_null_fields(columns: list[str]) -> Column:
    return (F.count("*") * len(columns) - reduce(add, map(F.count, columns))).alias(
        "null_fields"
    )
