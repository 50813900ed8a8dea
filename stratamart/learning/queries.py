"""Jobs that train and apply each model on a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stratamart.learning import (
    buyers,
    demand,
    outliers,
    product_attributes,
    recommendations,
)
from stratamart.plans.cleaning import read_cleaned, split_product_key
from stratamart.plans.star import StarSchema
from stratamart.schemas import CATEGORIES, CUSTOMERS, FULL_LOAD_TIME, PRODUCTS, SALES
from stratamart.sources.parquet import read_table

# Predictions start six months before the full extract so they can be compared with actuals.
BACKTEST_START = date(2024, 7, 1)


def impute_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a cost for every product version, as an alternative to the default of 0."""
    return product_attributes.estimate_costs(read_table(spark, data_dir, PRODUCTS))


def suggest_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every current product; most useful where no ERP category matches."""
    return product_attributes.suggest_categories(
        read_cleaned(spark, data_dir, PRODUCTS), read_table(spark, data_dir, CATEGORIES)
    )


def customer_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM)."""
    sales = read_cleaned(spark, data_dir, SALES)
    customers = read_table(spark, data_dir, CUSTOMERS)
    return buyers.segment_buyers(sales, customers, FULL_LOAD_TIME.date(), count)


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_START, months: int = 6
) -> DataFrame:
    """Return each buyer's probability of reordering within ``months``, and the actual outcome."""
    sales = read_cleaned(spark, data_dir, SALES)
    customers = read_table(spark, data_dir, CUSTOMERS)
    return buyers.predict_repeat_purchases(sales, customers, cutoff, months)


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_START, months: int = 6
) -> DataFrame:
    """Return forecast and actual monthly units per product category."""
    return demand.forecast_demand(
        StarSchema.over_folder(spark, data_dir), cutoff, months
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_START, count: int = 10
) -> DataFrame:
    """Recommend the products each buyer is most likely to buy next, excluding past purchases."""
    sales = read_cleaned(spark, data_dir, SALES)
    customers = read_table(spark, data_dir, CUSTOMERS)
    products = split_product_key(read_table(spark, data_dir, PRODUCTS))
    return recommendations.recommend(sales, customers, products, cutoff, count)


def unusual_sales_lines(
    spark: SparkSession, data_dir: str, threshold: float = 4.5
) -> DataFrame:
    """Return sales lines whose price, quantity or shipping time is an outlier for the product."""
    versions = split_product_key(read_table(spark, data_dir, PRODUCTS))
    return outliers.find_outlier_lines(
        StarSchema.over_folder(spark, data_dir).lines, versions, threshold
    )
