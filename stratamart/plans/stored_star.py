"""Persist the star schema as tables for read-heavy workloads."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart import schemas
from stratamart.functions.dates import month_start
from stratamart.functions.numbers import total
from stratamart.operators.joins import join_on
from stratamart.operators.rows import labelled, union_by_name
from stratamart.plans.star import FACT_SCHEMA, StarSchema, best_sellers, build_fact
from stratamart.session import materialize, run_concurrently
from stratamart.sources.versions import VersionLog

MONTH_COLUMN = "order_month"
STORED_FACT_SCHEMA = schemas.layout(FACT_SCHEMA, **{MONTH_COLUMN: schemas.DATE})


class DanglingKeyError(ValueError):
    """Raised when a foreign key in the fact table has no matching dimension row."""


class StarTables(NamedTuple):
    """The dimension and fact tables from a single load."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


class StoredStarSchema:
    """Fact and dimension tables, published together because surrogate keys can change between loads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = VersionLog(spark, folder)

    def store(self, star: StarSchema) -> StarTables:
        """Write and validate a new version. The previous version stays active until both steps succeed."""
        with self.log.publishing() as folder:
            dim_customers, dim_products = run_concurrently(
                self.spark,
                partial(self._write, star.dim_customers, f"{folder}/dim_customers"),
                partial(self._write, star.dim_products, f"{folder}/dim_products"),
            )
            sales_df = star.silver(schemas.SALES)
            hot_products_df = materialize(
                best_sellers(sales_df, dim_products), "best-sellers"
            )
            fact_df = build_fact(sales_df, dim_products, dim_customers, hot_products_df)
            # Rebalance by month to avoid small files and split large partitions across tasks.
            with_month_df = fact_df.withColumn(MONTH_COLUMN, month_start("order_date"))
            rebalanced_df = with_month_df.hint("rebalance", MONTH_COLUMN)
            rebalanced_df.write.partitionBy(MONTH_COLUMN).parquet(
                f"{folder}/fact_sales"
            )
            tables = StarTables(dim_customers, dim_products, self._read_fact(folder))
            check_foreign_keys(tables)
        return tables

    def read(self) -> StarTables:
        """Read the latest published version of the tables."""
        latest_version = self.log.latest()
        if latest_version is None:
            raise FileNotFoundError(f"No star schema is stored in {self.log.path}")
        return StarTables(
            self.spark.read.parquet(f"{latest_version.folder}/dim_customers"),
            self.spark.read.parquet(f"{latest_version.folder}/dim_products"),
            self._read_fact(latest_version.folder),
        )

    def _write(self, dim_df: DataFrame, folder: str) -> DataFrame:
        dim_df.write.parquet(folder)
        return self.spark.read.schema(dim_df.schema).parquet(folder)

    def _read_fact(self, folder: str) -> DataFrame:
        return self.spark.read.schema(STORED_FACT_SCHEMA).parquet(
            f"{folder}/fact_sales"
        )


def check_foreign_keys(tables: StarTables) -> None:
    """Raise ``DanglingKeyError`` if any non-null foreign key is missing from its dimension."""

    def find_dangling_keys(key: str, dim_df: DataFrame) -> DataFrame:
        fact_keys_df = tables.fact_sales.select(key).dropna().distinct()
        return labelled(
            fact_keys_df.join(dim_df, key, "left_anti").toDF("value"), key=key
        )

    violation = union_by_name(
        [
            find_dangling_keys("customer_key", tables.dim_customers),
            find_dangling_keys("product_key", tables.dim_products),
        ]
    ).first()
    if violation:
        raise DanglingKeyError(
            f"The fact's {violation.key} {violation.value} is not in its dimension"
        )


def summarize_by_month(tables: StarTables) -> DataFrame:
    """Return the fact row count, revenue and distinct customer and product counts per order month."""
    fact_df = tables.fact_sales

    def count_distinct_by_month(
        dim_df: DataFrame, key: str, natural_key: str, output_col: str
    ) -> DataFrame:
        fact_keys_df = fact_df.select(MONTH_COLUMN, key).distinct()
        return (
            fact_keys_df.join(dim_df, key, "left")
            .groupBy(MONTH_COLUMN)
            .agg(F.count_distinct(natural_key).alias(output_col))
        )

    summary_df = fact_df.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("fact_rows"), total("sales_amount").alias("sales_amount")
    )
    for counts_df in (
        count_distinct_by_month(
            tables.dim_customers, "customer_key", "customer_id", "customers"
        ),
        count_distinct_by_month(
            tables.dim_products, "product_key", "product_id", "products"
        ),
    ):
        summary_df = join_on(summary_df, counts_df, [MONTH_COLUMN], "inner")
    return summary_df
