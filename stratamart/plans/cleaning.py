"""Business rules that transform each bronze table into its silver counterpart."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stratamart import schemas
from stratamart.operators import cleansing
from stratamart.operators.dedupe import latest_per_key
from stratamart.operators.history import add_end_dates
from stratamart.operators.rows import drop_null_keys
from stratamart.sources.parquet import TableReader, make_folder_reader

# Mappings from source system codes and aliases to standard warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Source ID formats: the ERP customer number prefix, and the (start position, length) of the
# category ID and the product number within a CRM product key.
ERP_ID_PREFIX = "NAS"
PRODUCT_KEY_PARTS = {"cat_id": (1, 5), "prd_key": (7, None)}

# Raw columns that break ties between records with equal dates, keeping results deterministic.
CUSTOMER_TIEBREAKERS = [
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
]
VERSION_TIEBREAKERS = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line"]

NAME_COLUMNS = ["cst_firstname", "cst_lastname"]
SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
SALES_MEASURE_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")


def get_latest_customer_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer ID, dropping records with a null ID."""
    valid_df = drop_null_keys(records, ["cst_id"])
    return latest_per_key(valid_df, ["cst_id"], "cst_create_date", CUSTOMER_TIEBREAKERS)


def standardize_customers(records: DataFrame) -> DataFrame:
    """Trim the names and decode marital status and gender."""
    return (
        records.transform(cleansing.trim_columns, NAME_COLUMNS)
        .transform(cleansing.decode_codes, "cst_marital_status", MARITAL_STATUSES)
        .transform(cleansing.decode_codes, "cst_gndr", CRM_GENDERS)
    )


def clean_customers(records: DataFrame) -> DataFrame:
    """Deduplicate and standardize customers, keeping the latest record per ID."""
    return standardize_customers(get_latest_customer_records(records))


def split_product_key(versions: DataFrame) -> DataFrame:
    """Extract ``cat_id`` in ERP format, leaving only the product number in ``prd_key``."""
    split_df = cleansing.split_composite_key(versions, "prd_key", PRODUCT_KEY_PARTS)
    return cleansing.replace_separator(split_df, "cat_id", "-", "_")


def clean_products(versions: DataFrame) -> DataFrame:
    """Recompute version end dates, split keys, fill null costs and decode product lines.

    History is tracked by the full raw key, so end dates are computed before the split: a product
    number listed under two categories has two histories. Other columns are preserved.
    """
    cleaned_columns = schemas.CLEANED[schemas.PRODUCTS].names
    return (
        add_end_dates(
            versions, ["prd_key"], "prd_start_dt", "prd_end_dt", VERSION_TIEBREAKERS
        )
        .transform(split_product_key)
        .transform(cleansing.fill_nulls, {"prd_cost": 0})
        .transform(cleansing.decode_codes, "prd_line", PRODUCT_LINES)
        .select(
            *cleaned_columns,
            *[column for column in versions.columns if column not in cleaned_columns],
        )
    )


def clean_sales(lines: DataFrame) -> DataFrame:
    """Parse sales dates and repair amounts and prices, preserving other columns.

    Both repairs use the raw values, so neither depends on the other's derived result.
    """
    return (
        lines.transform(cleansing.int_dates, SALES_DATE_COLUMNS)
        .transform(cleansing.repair_amount, *SALES_MEASURE_COLUMNS, out="_amount")
        .transform(cleansing.derive_unit_price, *SALES_MEASURE_COLUMNS, out="sls_price")
        .drop("sls_sales")
        .withColumnRenamed("_amount", "sls_sales")
        .select(*lines.columns)
    )


def clean_demographics(people: DataFrame, today: date) -> DataFrame:
    """Convert ERP customer IDs to CRM format, null out future birth dates and decode gender."""
    return (
        people.transform(cleansing.strip_prefix, "cid", ERP_ID_PREFIX)
        .transform(cleansing.null_future_dates, "bdate", today)
        .transform(cleansing.decode_codes, "gen", ERP_GENDERS)
    )


def clean_locations(places: DataFrame) -> DataFrame:
    """Convert ERP customer IDs to CRM format and standardize country names."""
    normalized_df = cleansing.remove_separator(places, "cid", "-")
    return cleansing.normalize_aliases(normalized_df, "cntry", COUNTRY_ALIASES)


def clean_categories(categories: DataFrame) -> DataFrame:
    """Return the ERP categories unchanged."""
    return categories


def make_cleaning_reader(read_bronze: TableReader, load_time: datetime) -> TableReader:
    """Return a reader that cleans each bronze table on read, without persisting it."""
    rules = {
        schemas.CUSTOMERS: clean_customers,
        schemas.PRODUCTS: clean_products,
        schemas.SALES: clean_sales,
        schemas.LOCATIONS: clean_locations,
        schemas.DEMOGRAPHICS: partial(clean_demographics, today=load_time.date()),
        schemas.CATEGORIES: clean_categories,
    }
    return lambda table: rules[table](read_bronze(table))


def read_cleaned(
    spark: SparkSession,
    data_dir: str,
    table: str,
    load_time: datetime = schemas.FULL_LOAD_TIME,
) -> DataFrame:
    """Read a source table from ``data_dir`` and clean it."""
    return make_cleaning_reader(make_folder_reader(spark, data_dir), load_time)(table)
