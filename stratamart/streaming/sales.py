"""Streaming jobs that incrementally aggregate incoming sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stratamart.functions.numbers import total
from stratamart.functions.text import normalize_text_key
from stratamart.incremental.totals import TotalsTable
from stratamart.operators.copies import COPY_COUNT_COLUMN, collapse_duplicates
from stratamart.operators.joins import Lookup, distinct_keys, enrich
from stratamart.plans.cleaning import clean_sales, split_product_key
from stratamart.plans.star import StarSchema
from stratamart.quality.audits import needs_repair
from stratamart.schemas import BIGINT, DATE, TEXT, layout
from stratamart.sources.tables import UpsertTable, store_once
from stratamart.streaming.job import MicroBatchJob

LATE_AFTER_DAYS = 30


class DailySalesStream(MicroBatchJob):
    """Maintains line count, quantity and revenue per order date and product category.

    The product category lookup is persisted on first initialization and reused on restart.
    """

    MEASURES = ("line_count", "quantity", "sales_amount")

    def __init__(self, spark: SparkSession, path: str, star: StarSchema):
        group_schema = layout(order_date=DATE, category=TEXT)
        self.totals = TotalsTable(spark, path, group_schema, self.MEASURES)
        super().__init__(self.totals.log)
        categories = collapse_duplicates(star.products, "product_number", "category")
        self.categories = store_once(categories, f"{path}/categories")

    def result(self) -> DataFrame:
        return self.totals.read()

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            clean_sales(stream_df)
            .select(
                "sls_order_dt", "sls_prd_key", F.lit(1), "sls_quantity", "sls_sales"
            )
            .toDF("order_date", "product_number", *self.MEASURES)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lookup = Lookup(
            self.categories, "product_number", "product_number", ["category"]
        )
        weighted_measures = {
            name: F.col(name) * F.col(COPY_COUNT_COLUMN) for name in self.MEASURES
        }
        self.totals.add(
            enrich(batch_df, lookup).withColumns(weighted_measures), batch_id
        )


class OrderTotalsStream(MicroBatchJob):
    """Maintains each order's totals from the latest daily extract that contains the order.

    An extract may span micro-batches or arrive out of order. Each order's row therefore also
    stores its distinct extract dates, so that each delivery is counted only once.
    """

    MEASURES = ("line_count", "unshipped_lines", "sales_amount")

    def __init__(self, spark: SparkSession, path: str):
        schema = layout(
            order_number=TEXT,
            deliveries=BIGINT,
            last_extract_date=DATE,
            **dict.fromkeys(self.MEASURES, BIGINT),
            extract_dates=ArrayType(DATE),
        )
        self.table = UpsertTable(spark, path, schema, F.col("order_number"))
        super().__init__(self.table.log)

    def result(self) -> DataFrame:
        return self.table.read().drop("extract_dates")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_sales(stream_df.filter(F.isnotnull("sls_ord_num"))).select(
            normalize_text_key("sls_ord_num").alias("order_number"),
            "extract_date",
            F.lit(1).alias("line_count"),
            F.isnull("sls_ship_dt").cast("int").alias("unshipped_lines"),
            F.col("sls_sales").alias("sales_amount"),
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_latest = F.col("extract_date") == F.col("last_extract_date")
        latest_measures = {
            name: F.when(is_latest, F.col(name)) for name in self.MEASURES
        }
        existing_extracts = (
            self.table.matching(batch_df)
            .withColumn("extract_date", F.explode("extract_dates"))
            .withColumns(latest_measures)
            .select(*batch_df.columns)
        )
        last_extract_date = F.max("extract_date").over(
            Window.partitionBy("order_number")
        )
        order_totals = (
            batch_df.union(existing_extracts)
            .groupBy("order_number", "extract_date")
            .agg(*[F.sum(name).alias(name) for name in self.MEASURES])
            .withColumn("last_extract_date", last_extract_date)
            .groupBy("order_number", "last_extract_date")
            .agg(
                F.count("*").alias("deliveries"),
                F.collect_list("extract_date").alias("extract_dates"),
                *[total(value).alias(name) for name, value in latest_measures.items()],
            )
        )
        self.table.upsert(order_totals, batch_id)


class SalesQualityStream(MicroBatchJob):
    """Maintains counts of undated, late, repaired and orphaned sales lines per extract date.

    The raw customer and product keys are persisted on first initialization and reused on
    restart.
    """

    MEASURES = (
        "line_count",
        "undated_lines",
        "late_lines",
        "repaired_lines",
        "unknown_customer_lines",
        "unknown_product_lines",
    )

    def __init__(
        self, spark: SparkSession, path: str, customers: DataFrame, products: DataFrame
    ):
        self.report = TotalsTable(spark, path, layout(extract_date=DATE), self.MEASURES)
        super().__init__(self.report.log)
        self.lookups = (
            self._known("customer", "sls_cust_id", customers, "cst_id"),
            self._known(
                "product", "sls_prd_key", split_product_key(products), "prd_key"
            ),
        )

    def result(self) -> DataFrame:
        return self.report.read()

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_sales(
            stream_df.withColumn("repaired_lines", needs_repair())
        ).select(
            "extract_date",
            "sls_cust_id",
            "sls_prd_key",
            "repaired_lines",
            F.isnull("sls_order_dt").alias("undated_lines"),
            (F.datediff("extract_date", "sls_order_dt") > LATE_AFTER_DAYS).alias(
                "late_lines"
            ),
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        flags = enrich(batch_df, *self.lookups).withColumns(
            {
                "line_count": F.lit(True),
                "unknown_customer_lines": F.isnull("customer"),
                "unknown_product_lines": F.isnull("product"),
            }
        )
        counts = flags.withColumns(
            {name: F.col(name).cast("int") for name in self.MEASURES}
        )
        self.report.add(counts, batch_id)

    def _known(
        self, name: str, sales_key: str, source_df: DataFrame, source_key: str
    ) -> Lookup:
        keys = store_once(
            distinct_keys(source_df, source_key, name), f"{self.path}/{name}_keys"
        )
        return Lookup(keys, sales_key, name, [name])
