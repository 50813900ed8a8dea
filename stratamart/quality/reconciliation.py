"""Reconciliation checks across tables and layers: orphan keys, join fan-out and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stratamart.functions.dates import month_start
from stratamart.functions.numbers import total
from stratamart.functions.text import (
    MISSING,
    normalize_key,
    coalesce_labels,
    normalize_text_key,
)
from stratamart.operators.copies import (
    collapse_duplicates,
    weighted_count,
    weighted_sum,
)
from stratamart.operators.joins import Lookup, distinct_keys, enrich, hint_sort_merge
from stratamart.operators.profiling import count_keys_per_source
from stratamart.operators.rows import labelled
from stratamart.plans.cleaning import clean_sales, split_product_key
from stratamart.plans.star import SALES_RENAMES, StarSchema
from stratamart.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from stratamart.sources.parquet import TableReader


def orphan_sales_keys(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find unmatched product numbers and customer ids in cleaned sales, including nulls.

    ``products`` holds product numbers in ``prd_key``, and ``customers`` holds ids in ``cst_id``.
    """

    def find_orphans(
        name: str, sales_key: str, dimension: DataFrame, key: str
    ) -> DataFrame:
        sales_by_key = _group_sales_by_key(sales, sales_key).agg(
            F.count("*").alias("line_count"),
            total("sls_sales").alias("sales_amount"),
            F.max("sls_order_dt").alias("last_order_date"),
        )
        known_keys = distinct_keys(dimension, key, "key_value").withColumn(
            "known", F.lit(True)
        )
        # Avoid an anti join: Spark would push it below the aggregation and shuffle every line.
        joined = sales_by_key.join(hint_sort_merge(known_keys), "key_value", "left")
        return _label_with_dimension(
            joined.filter(F.isnull("known")).drop("known"), name
        )

    return find_orphans("product", "sls_prd_key", products, "prd_key").union(
        find_orphans("customer", "sls_cust_id", customers, "cst_id")
    )


def dimension_fanout(star: StarSchema) -> DataFrame:
    """Find duplicate natural keys in dimensions and the fact rows and revenue added by fan-out."""

    def measure_fanout(name: str, dimension: DataFrame, key: str) -> DataFrame:
        duplicate_keys = (
            collapse_duplicates(dimension, normalize_key(dimension, key))
            .toDF("key_value", "dimension_rows")
            .filter(F.isnotnull("key_value") & (F.col("dimension_rows") > 1))
        )
        sales_by_key = _group_sales_by_key(star.lines, key).agg(
            F.count("*").alias("lines"), total("sales_amount").alias("amount")
        )
        line_count = F.coalesce("lines", F.lit(0))
        amount = F.coalesce("amount", F.lit(0))
        extra_matches = F.col("dimension_rows") - 1
        report = duplicate_keys.join(sales_by_key, "key_value", "left").select(
            "key_value",
            "dimension_rows",
            line_count.alias("line_count"),
            (line_count * extra_matches).alias("extra_rows"),
            (amount * extra_matches).alias("extra_amount"),
        )
        return _label_with_dimension(report, name)

    return measure_fanout("customer", star.customers, "customer_id").union(
        measure_fanout("product", star.products, "product_number")
    )


def category_mismatches(raw_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Find category ids only in products ('unknown') or only in the category list ('unused')."""
    sources = {
        "product_rows": split_product_key(raw_products).select("cat_id"),
        "category_rows": categories.select("id"),
    }
    mismatch_type = F.when(F.col("category_rows") == 0, "unknown").when(
        F.col("product_rows") == 0, "unused"
    )
    return (
        count_keys_per_source(sources, "category_id")
        .select("category_id", mismatch_type.alias("problem"), *sources)
        .filter(F.isnotnull("problem"))
    )


def customer_source_coverage(read_silver: TableReader) -> DataFrame:
    """Find customer numbers that are missing or duplicated in the CRM or either ERP table."""
    sources = {
        "crm_rows": read_silver(CUSTOMERS).select("cst_key"),
        "demographics_rows": read_silver(DEMOGRAPHICS).select("cid"),
        "location_rows": read_silver(LOCATIONS).select("cid"),
    }
    counts = count_keys_per_source(sources, "customer_number")
    return counts.filter((F.least(*sources) != 1) | (F.greatest(*sources) != 1))


def gender_source_conflicts(read_silver: TableReader) -> DataFrame:
    """Count customers per CRM and ERP gender pair, with the resolved gender and a conflict flag."""
    crm = collapse_duplicates(
        read_silver(CUSTOMERS), "cst_key", F.col("cst_gndr").alias("crm_gender")
    )
    erp = (
        read_silver(DEMOGRAPHICS)
        .select(normalize_text_key("cid"), "gen")
        .toDF("cid", "erp_gender")
        .distinct()
    )
    genders = [
        F.nullif(column, F.lit(MISSING)) for column in ("crm_gender", "erp_gender")
    ]
    return (
        enrich(crm, Lookup(erp, "cst_key", "cid", ["erp_gender"]))
        .groupBy("crm_gender", "erp_gender")
        .agg(weighted_count().alias("customers"))
        .select(
            "crm_gender",
            "erp_gender",
            coalesce_labels("crm_gender", "erp_gender").alias("chosen_gender"),
            F.coalesce(genders[0] != genders[1], F.lit(False)).alias("conflict"),
            "customers",
        )
    )


def layer_reconciliation(raw_sales: DataFrame, star: StarSchema) -> DataFrame:
    """Compare sales rows and revenue per order month across bronze, silver and gold in one scan.

    Each line retains its raw amount through cleaning. The dimension joins only count how many
    fact rows the line produces.
    """
    cleaned = clean_sales(raw_sales.withColumn("raw_amount", F.col("sls_sales")))
    return (
        star.with_customers(
            star.with_products(cleaned.withColumnsRenamed(SALES_RENAMES))
        )
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("bronze_rows"),
            total("raw_amount").alias("bronze_amount"),
            F.count("*").alias("silver_rows"),
            total("sales_amount").alias("silver_amount"),
            weighted_count().alias("gold_rows"),
            weighted_sum("sales_amount").alias("gold_amount"),
            weighted_count(~(F.col("has_product") & F.col("has_customer"))).alias(
                "orphan_rows"
            ),
        )
    )


def _group_sales_by_key(sales: DataFrame, key: str) -> GroupedData:
    return sales.groupBy(normalize_key(sales, key).alias("key_value"))


def _label_with_dimension(report: DataFrame, name: str) -> DataFrame:
    with_string_key = report.withColumn("key_value", F.col("key_value").cast("string"))
    return labelled(with_string_key, dimension_name=name)
