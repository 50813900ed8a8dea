"""Entry points for the reports. Each reads its source tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratamart.plans.cleaning import read_cleaned
from stratamart.plans.star import StarSchema
from stratamart.reports import customers, products, sales
from stratamart.reports.backlog import daily_backlog
from stratamart.schemas import FULL_LOAD_TIME, PRODUCTS, SALES
from stratamart.session import new_scratch_folder
from stratamart.sources.parquet import read_table
from stratamart.sources.tables import store


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, buyers and revenue, with a running total and prior-year revenue."""
    return sales.monthly_trend(StarSchema.over_folder(spark, data_dir))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and revenue share by subcategory, with subtotals and a grand total."""
    return sales.category_rollup(StarSchema.over_folder(spark, data_dir))


def market_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue and distinct orders over country, product line and year."""
    return sales.market_cube(StarSchema.over_folder(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping times and late shipments per country and order month."""
    return sales.delivery_performance(StarSchema.over_folder(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 line amounts per category and year."""
    return sales.amount_quantiles(StarSchema.over_folder(spark, data_dir))


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lifetime orders, products, revenue and first and last order dates per customer."""
    return customers.lifetime_summary(StarSchema.over_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active customers and revenue per cohort, defined by first order month."""
    return customers.cohort_retention(StarSchema.over_folder(spark, data_dir))


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, buyers and revenue by gender, marital status and age band."""
    star = StarSchema.over_folder(spark, data_dir)
    return customers.sales_by_demographics(star, FULL_LOAD_TIME.date())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, month, year and overall from stored daily sketches."""
    summaries = customers.daily_buyer_summaries(read_cleaned(spark, data_dir, SALES))
    return customers.active_customers(
        store(summaries, new_scratch_folder(spark, "daily-buyers"))
    )


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current products by revenue, with buyers, units and cumulative revenue share."""
    return products.revenue_ranking(StarSchema.over_folder(spark, data_dir))


def top_products_by_country(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each country."""
    return products.top_by_country(StarSchema.over_folder(spark, data_dir), top_n)


def sales_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sales line's margin using the product cost as of the order date."""
    return products.margins_at_historic_cost(
        read_cleaned(spark, data_dir, SALES), read_cleaned(spark, data_dir, PRODUCTS)
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that are frequently ordered together, with their lift."""
    return products.frequent_product_pairs(
        read_table(spark, data_dir, SALES), min_orders
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, amount and overdue count of unshipped lines per day and category."""
    return daily_backlog(StarSchema.over_folder(spark, data_dir), FULL_LOAD_TIME.date())
