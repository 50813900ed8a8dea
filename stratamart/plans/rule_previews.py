"""Previews that apply each warehouse transformation in isolation to its full input table.

Use these to debug a wrong silver or gold value by inspecting the output of a single rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.operators import cleansing, dedupe, history, numbering, profiling, rows
from stratamart.operators.copies import expand_counted_rows
from stratamart.plans import cleaning
from stratamart.plans.cleaning import read_cleaned
from stratamart.plans.star import (
    SALES_RENAMES,
    StarSchema,
    join_customer_sources,
    resolve_keys,
    with_categories,
)
from stratamart.plans.warehouse import ALL_TABLES, Warehouse
from stratamart.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FULL_LOAD_TIME,
    LOAD_TIME_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from stratamart.sources import catalog
from stratamart.sources.parquet import read_table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw sales lines with their declared schema."""
    return read_table(spark, data_dir, SALES)


def declare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the bronze tables, then return each column's catalog type and non-null count."""
    bronze = Warehouse.scratch(spark).bronze
    bronze.declare()

    def load_and_profile(table: str) -> DataFrame:
        bronze.replace(table, read_table(spark, data_dir, table))
        bronze_df = bronze.read(table)
        metrics = {
            column: {"data_type": F.lit(data_type), "value_count": F.count(column)}
            for column, data_type in bronze_df.dtypes
        }
        return rows.labelled(
            profiling.aggregate_per_column(bronze_df, metrics), table_name=table
        )

    return rows.union_by_name(map(load_and_profile, ALL_TABLES))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze product table twice and return it, showing that a full refresh is idempotent."""
    bronze = Warehouse.scratch(spark).bronze
    bronze.declare(PRODUCTS)
    for _ in range(2):
        bronze.replace(PRODUCTS, read_table(spark, data_dir, PRODUCTS))
    return bronze.read(PRODUCTS)


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load timestamp to raw customer records."""
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    return cleansing.add_load_time(customers_df, LOAD_TIME_COLUMN, FULL_LOAD_TIME)


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current products with their categories as the ``current_products`` view and read it."""
    return catalog.publish_view(
        StarSchema.over_folder(spark, data_dir).products, "current_products"
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cleaned sales columns and rename them to their business names."""
    return rows.project_rename(read_cleaned(spark, data_dir, SALES), SALES_RENAMES)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw customer records with a null ID."""
    return rows.drop_null_keys(read_table(spark, data_dir, CUSTOMERS), ["cst_id"])


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned product versions that have no end date."""
    return history.current_rows(read_cleaned(spark, data_dir, PRODUCTS), "prd_end_dt")


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim first and last names in raw customer records."""
    return cleansing.trim_columns(
        read_table(spark, data_dir, CUSTOMERS), cleaning.NAME_COLUMNS
    )


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product line codes to labels in raw product versions."""
    products_df = read_table(spark, data_dir, PRODUCTS)
    return cleansing.decode_codes(products_df, "prd_line", cleaning.PRODUCT_LINES)


def decode_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each gender spelling to its standard label in raw demographics."""
    demographics_df = read_table(spark, data_dir, DEMOGRAPHICS)
    return cleansing.decode_codes(demographics_df, "gen", cleaning.ERP_GENDERS)


def normalize_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize country names in raw locations."""
    locations_df = read_table(spark, data_dir, LOCATIONS)
    return cleansing.normalize_aliases(locations_df, "cntry", cleaning.COUNTRY_ALIASES)


def split_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw product key with the category ID and product number parsed from it."""
    products_df = read_table(spark, data_dir, PRODUCTS).withColumn(
        "raw_key", F.col("prd_key")
    )
    return cleaning.split_product_key(products_df).select(
        "prd_id", "raw_key", "cat_id", "prd_key"
    )


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null costs with 0 in raw product versions."""
    return cleansing.fill_nulls(read_table(spark, data_dir, PRODUCTS), {"prd_cost": 0})


def int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three integer-encoded date columns in raw sales lines."""
    return cleansing.int_dates(
        read_table(spark, data_dir, SALES), cleaning.SALES_DATE_COLUMNS
    )


def repair_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the repaired amount to raw sales lines."""
    sales_df = read_table(spark, data_dir, SALES)
    return cleansing.repair_amount(
        sales_df, *cleaning.SALES_MEASURE_COLUMNS, out="new_sales"
    )


def derive_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the repaired unit price to raw sales lines."""
    sales_df = read_table(spark, data_dir, SALES)
    return cleansing.derive_unit_price(
        sales_df, *cleaning.SALES_MEASURE_COLUMNS, out="new_price"
    )


def strip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the ERP prefix from customer IDs in raw demographics."""
    demographics_df = read_table(spark, data_dir, DEMOGRAPHICS)
    return cleansing.strip_prefix(demographics_df, "cid", cleaning.ERP_ID_PREFIX)


def remove_separator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hyphens from customer IDs in raw locations."""
    return cleansing.remove_separator(
        read_table(spark, data_dir, LOCATIONS), "cid", "-"
    )


def null_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set birth dates after the load date to null in raw demographics."""
    demographics_df = read_table(spark, data_dir, DEMOGRAPHICS)
    return cleansing.null_future_dates(demographics_df, "bdate", FULL_LOAD_TIME.date())


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's CRM gender, ERP gender and the coalesced value the warehouse uses."""
    genders_df = enrich_from_sources(spark, data_dir).select(
        "cst_id", "cst_gndr", "gen"
    )
    return cleansing.coalesce_sources(genders_df, "cst_gndr", "gen", out="gender")


def enrich_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned customers to all matching rows in both ERP tables."""
    return expand_counted_rows(
        join_customer_sources(StarSchema.over_folder(spark, data_dir).silver)
    )


def enrich_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all cleaned product versions, including historical ones, to their categories."""
    categories_df = read_cleaned(spark, data_dir, CATEGORIES)
    return with_categories(read_cleaned(spark, data_dir, PRODUCTS), categories_df)


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line's natural keys and the surrogate keys they resolve to."""
    star = StarSchema.over_folder(spark, data_dir)
    resolved_df = resolve_keys(
        star.silver(SALES), star.dim_products, star.dim_customers
    )
    natural_keys = ["order_number", "product_number", "customer_id"]
    return resolved_df.select(*natural_keys, "product_key", "customer_key")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record per customer ID, treating null IDs as one group."""
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    return dedupe.latest_per_key(
        customers_df, ["cst_id"], "cst_create_date", cleaning.CUSTOMER_TIEBREAKERS
    )


def close_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each raw product version's end date to the day before the next version starts."""
    products_df = read_table(spark, data_dir, PRODUCTS)
    return history.add_end_dates(
        products_df,
        ["prd_key"],
        "prd_start_dt",
        "prd_end_dt",
        cleaning.VERSION_TIEBREAKERS,
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to raw customer records, ordered by ID and creation date."""
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    return numbering.add_surrogate_key(
        customers_df, ["cst_id", "cst_create_date"], "record_key"
    )
