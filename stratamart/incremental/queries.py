"""Jobs that run each incremental merge on a folder's full and daily extracts in scratch space."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stratamart import schemas
from stratamart.incremental import customers
from stratamart.incremental.change_feed import write_change_feed
from stratamart.incremental.daily import MergedTables
from stratamart.incremental.late_dimensions import LateDimensionBuffer
from stratamart.incremental.products import ProductHistory
from stratamart.incremental.sales import MonthlyTotals, SalesTable
from stratamart.plans.cleaning import clean_sales, make_cleaning_reader
from stratamart.session import materialize, new_scratch_folder, run_concurrently
from stratamart.sources.parquet import make_folder_reader, read_table


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily extracts and return the customer table with each row's change type."""
    table = customers.CustomerTable(spark, new_scratch_folder(spark, "customers"))
    table.merge(read_table(spark, data_dir, schemas.CUSTOMERS), schemas.FULL_LOAD_TIME)
    base_version = table.log.number
    table.merge(
        read_table(spark, data_dir, schemas.CUSTOMER_DELTA), schemas.DELTA_LOAD_TIME
    )
    return table.with_change_types(since=base_version)


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys to the customers in the full and daily extracts."""
    key_map = customers.CustomerKeyMap(
        spark, new_scratch_folder(spark, "customer-keys")
    )
    key_map.extend(read_table(spark, data_dir, schemas.CUSTOMERS), load_number=1)
    key_map.extend(read_table(spark, data_dir, schemas.CUSTOMER_DELTA), load_number=2)
    return key_map.read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 customer history instead of keeping only the latest record."""
    return customers.build_customer_history(
        read_table(spark, data_dir, schemas.CUSTOMERS)
    )


def merge_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and backdated versions from the daily extracts and return the product history."""
    history = ProductHistory(spark, new_scratch_folder(spark, "products"))
    history.add(read_table(spark, data_dir, schemas.PRODUCTS))
    history.merge(read_table(spark, data_dir, schemas.PRODUCT_DELTA))
    return history.versions()


def upsert_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected orders from the daily extracts and return the sales table."""
    sales = SalesTable(spark, new_scratch_folder(spark, "sales"))
    sales.load(read_table(spark, data_dir, schemas.SALES))
    sales.merge(read_table(spark, data_dir, schemas.SALES_DELTA))
    return sales.read()


def refresh_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of monthly product totals restated by the daily extracts."""
    sales = SalesTable(spark, new_scratch_folder(spark, "sales"))
    totals = MonthlyTotals(spark, new_scratch_folder(spark, "monthly-totals"))
    sales.load(read_table(spark, data_dir, schemas.SALES))
    totals.refresh(sales)
    base_version = totals.log.number
    sales.merge(read_table(spark, data_dir, schemas.SALES_DELTA))
    totals.refresh(sales)
    return totals.restatements(since=base_version)


def resolve_late_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines buffered for a missing customer or product, with any resolution date."""
    read = make_folder_reader(spark, data_dir)
    buffer = LateDimensionBuffer(spark, new_scratch_folder(spark, "held-lines"))
    buffer.hold(
        clean_sales(read(schemas.SALES)),
        read(schemas.CUSTOMERS),
        read(schemas.PRODUCTS),
    )
    buffer.resolve(read(schemas.CUSTOMER_DELTA), read(schemas.PRODUCT_DELTA))
    sales_df = buffer.released().unionByName(buffer.waiting(), allowMissingColumns=True)
    sales_columns = [
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_sales",
    ]
    return sales_df.select(
        *sales_columns, "customer_state", "product_state", "resolved_on"
    )


def merged_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table after merging the daily extracts of all three CRM tables."""
    read = make_folder_reader(spark, data_dir)
    tables = MergedTables(spark, new_scratch_folder(spark, "merged"))
    tables.seed(read, schemas.FULL_LOAD_TIME)
    tables.merge(read, schemas.DELTA_LOAD_TIME)
    star = tables.star(make_cleaning_reader(read, schemas.FULL_LOAD_TIME))
    dimensions = run_concurrently(
        spark,
        partial(materialize, star.dim_products, "products"),
        partial(materialize, star.dim_customers, "customers"),
    )
    return star.fact_over(*dimensions)


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change counts for the customers, products and orders changed by the daily extracts."""
    read = make_folder_reader(spark, data_dir)
    tables = MergedTables(spark, new_scratch_folder(spark, "merged"))
    tables.seed(read, schemas.FULL_LOAD_TIME)
    old_snapshot = tables.cleaned()
    base_versions = tables.versions()
    tables.merge(read, schemas.DELTA_LOAD_TIME)
    new_snapshot = tables.cleaned()
    folder = new_scratch_folder(spark, "changes")
    return write_change_feed(
        old_snapshot.get, new_snapshot.get, folder, tables.unshared_with(base_versions)
    )
