"""Entry points for the data quality jobs. Each reads its source tables from ``data_dir``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.functions.text import normalize_text_key
from stratamart.operators import profiling, sketches
from stratamart.operators.rows import filter_by_key
from stratamart.plans.cleaning import read_cleaned, split_product_key
from stratamart.plans.star import StarSchema
from stratamart.quality import audits, checks, reconciliation
from stratamart.quality.join_keys import shared_values
from stratamart.schemas import (
    BRONZE,
    CATEGORIES,
    CUSTOMERS,
    FULL_LOAD_TIME,
    PRODUCTS,
    SALES,
)
from stratamart.session import new_scratch_folder
from stratamart.sources.parquet import make_folder_reader, read_table
from stratamart.sources.tables import store


def profile_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard checks, store their findings and return counts per check and column."""
    findings_path = new_scratch_folder(spark, "findings")
    return checks.run_checks(
        make_folder_reader(spark, data_dir), findings_path, FULL_LOAD_TIME.date()
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys in the raw customer, product and demographics tables."""
    return _run_check(spark, data_dir, "key_violations").drop("column_name")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values in the raw code columns to show which need a label mapping."""
    return _run_check(spark, data_dir, "distinct_values")


def untrimmed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw first names and product names with leading or trailing spaces."""
    return _run_check(spark, data_dir, "untrimmed_values")


def nonpositive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions with a null, zero or negative cost and show their cleaned cost."""
    fixed_cost = F.coalesce("prd_cost", F.lit(0)).alias("fixed_cost")
    return _run_check(spark, data_dir, "nonpositive_values").select(
        "prd_id", "prd_key", fixed_cost
    )


def prefixed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ERP customer ids whose prefix prevents a direct join to the CRM."""
    return _run_check(spark, data_dir, "prefixed_values").select("cid")


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ERP birth dates later than the load date."""
    return _run_check(spark, data_dir, "future_dates").select("cid", "bdate")


def decode_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw code with its cleaned label and row count."""
    return checks.preview_decoding(make_folder_reader(spark, data_dir))


def validity_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and recomputed end dates of each product version."""
    return checks.preview_validity(read_table(spark, data_dir, PRODUCTS))


def lookup_by_key(
    spark: SparkSession, data_dir: str, customer_id: int = 29466
) -> DataFrame:
    """Return all raw records for one customer so that duplicates can be inspected."""
    return filter_by_key(read_table(spark, data_dir, CUSTOMERS), "cst_id", customer_id)


def match_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw product versions to ERP categories on the category id in the product key."""
    read_bronze = make_folder_reader(spark, data_dir)
    return checks.join_on_key_part(
        read_bronze(PRODUCTS), "cat_id", read_bronze(CATEGORIES), "id"
    )


def match_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw product versions to raw sales lines on product number."""
    read_bronze = make_folder_reader(spark, data_dir)
    return checks.join_on_key_part(
        read_bronze(PRODUCTS), "prd_key", read_bronze(SALES), "sls_prd_key"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of null, distinct, blank and overlong values for each raw column."""
    profile = partial(profiling.column_profile, width=checks.DECLARED_TEXT_WIDTH)
    return checks.profile_all_tables(make_folder_reader(spark, data_dir), profile)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality as a cheap way to distinguish keys from codes."""
    return checks.profile_all_tables(
        make_folder_reader(spark, data_dir), sketches.column_cardinality
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find customer ids and product numbers in roughly ``min_share`` or more of sales lines."""
    keys = read_table(spark, data_dir, SALES).select(
        "sls_cust_id", normalize_text_key("sls_prd_key").alias("sls_prd_key")
    )
    return sketches.find_frequent_values(keys, min_share).toDF(
        "column_name", "key_value", "approx_lines"
    )


def dropped_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit table of raw customer records dropped by deduplication."""
    dropped = audits.dropped_customer_records(read_table(spark, data_dir, CUSTOMERS))
    return store(dropped, new_scratch_folder(spark, "dropped-customers"))


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines whose amount or price is changed or left inconsistent by cleaning."""
    return audits.audit_sales_repairs(read_table(spark, data_dir, SALES))


def sales_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales dates that are missing, malformed, invalid or earlier than the order date."""
    return audits.sales_date_violations(read_table(spark, data_dir, SALES))


def repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order and product combinations, which cause double counting."""
    return audits.repeated_sales_lines(read_table(spark, data_dir, SALES))


def orphan_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and customer keys in sales with no dimension row, and the revenue affected."""
    read_bronze = make_folder_reader(spark, data_dir)
    return reconciliation.orphan_sales_keys(
        read_cleaned(spark, data_dir, SALES),
        read_bronze(CUSTOMERS),
        split_product_key(read_bronze(PRODUCTS)),
    )


def category_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product category ids missing from the ERP list, and unused ERP categories."""
    read_bronze = make_folder_reader(spark, data_dir)
    return reconciliation.category_mismatches(
        read_bronze(PRODUCTS), read_bronze(CATEGORIES)
    )


def customer_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer numbers that are missing or duplicated in any of the three sources."""
    return reconciliation.customer_source_coverage(
        StarSchema.over_folder(spark, data_dir).silver
    )


def gender_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per CRM and ERP gender pair, with the resolved gender and a conflict flag."""
    return reconciliation.gender_source_conflicts(
        StarSchema.over_folder(spark, data_dir).silver
    )


def dimension_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in dimensions and the fact rows and revenue added by fan-out."""
    return reconciliation.dimension_fanout(StarSchema.over_folder(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales rows and revenue by layer to expose repairs, duplicates and orphans."""
    star = StarSchema.over_folder(spark, data_dir)
    return reconciliation.layer_reconciliation(read_table(spark, data_dir, SALES), star)


def discover_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate join keys in the cleaned tables by value overlap, and check for fan-out."""
    return shared_values(
        {table: read_cleaned(spark, data_dir, table) for table in BRONZE}
    )


def _run_check(spark: SparkSession, data_dir: str, check_name: str) -> DataFrame:
    return checks.build_standard_checks(FULL_LOAD_TIME.date())[check_name].run(
        make_folder_reader(spark, data_dir)
    )
