"""Customer reports. Sales are aggregated by customer id before the dimension join."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.functions.dates import age_in_years, month_index, month_start
from stratamart.functions.text import normalize_text_key
from stratamart.operators.cleansing import fill_nulls
from stratamart.operators.copies import weighted_count, weighted_sum
from stratamart.operators.joins import join_on
from stratamart.operators.rows import drop_null_keys
from stratamart.operators.sketches import estimate_distinct_count, distinct_sketch
from stratamart.plans.star import StarSchema


def lifetime_summary(star: StarSchema) -> DataFrame:
    """Return order and product counts, revenue and first and last order dates per customer."""
    customer_totals = (
        star.with_products(_aggregate_orders_and_products(star.lines))
        .groupBy("customer_id")
        .agg(
            F.count_if("is_order").alias("orders"),
            weighted_count(F.col("has_product")).alias("products"),
            weighted_sum("amount").alias("sales_amount"),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
        )
    )
    summary = join_on(star.customer_countries, customer_totals, ["customer_id"], "left")
    return fill_nulls(summary, {"orders": 0, "products": 0, "sales_amount": 0})


def cohort_retention(star: StarSchema) -> DataFrame:
    """Return monthly active customers and revenue per cohort, defined by first order month."""
    active_months = (
        star.with_products(drop_null_keys(star.lines, ["customer_id", "order_date"]))
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(weighted_sum("sales_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        star.with_customers(active_months)
        .filter(F.col("has_customer"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            weighted_count().alias("active_customers"),
            weighted_sum("amount").alias("amount"),
        )
        .withColumns({"cohort_size": cohort_size, "sales_amount": F.col("amount")})
        .drop("amount")
    )


def sales_by_demographics(star: StarSchema, today: date) -> DataFrame:
    """Aggregate customers, buyers and revenue by gender, marital status and ten-year age band."""
    customer_revenue = (
        star.with_products(star.lines)
        .groupBy("customer_id")
        .agg(weighted_sum("sales_amount").alias("amount"))
    )
    age = age_in_years("birthdate", today)
    return (
        join_on(star.customers, customer_revenue, ["customer_id"], "left")
        .groupBy("gender", "marital_status", (age - F.pmod(age, 10)).alias("age_band"))
        .agg(
            weighted_count().alias("customers"),
            weighted_count(F.isnotnull("amount")).alias("buyers"),
            weighted_sum("amount").alias("sales_amount"),
        )
    )


def daily_buyer_summaries(sales: DataFrame) -> DataFrame:
    """Summarize cleaned sales per order date as a line count and a buyer sketch (at most 16 KB)."""
    return (
        drop_null_keys(sales, ["sls_cust_id", "sls_order_dt"])
        .groupBy(F.col("sls_order_dt").alias("day"))
        .agg(
            F.count("*").alias("lines"), distinct_sketch("sls_cust_id").alias("buyers")
        )
    )


def active_customers(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to line counts and estimated buyers by day, month, year and total."""
    period_starts = {
        "day": F.col("day"),
        "month": month_start("day"),
        "year": F.trunc("day", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        summaries.select(F.inline(F.array(*periods)), "lines", "buyers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("lines").alias("line_count"),
            estimate_distinct_count("buyers").alias("approx_customers"),
        )
    )


def _aggregate_orders_and_products(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per (customer, order number) and one per (customer, product number).

    Order rows, which are fewer, hold the dates. Product rows hold the amounts, which are later
    weighted by dimension row count. Grouping sets would shuffle dates and amounts at both grains.
    """
    is_order_grain = F.col("by_order")
    number = F.col("number")
    group_key = F.when(is_order_grain, F.col("order_number")).otherwise(
        F.col("product_number")
    )
    order_date = F.when(is_order_grain, F.col("order_date"))
    return (
        lines.withColumn("by_order", F.explode(F.array(F.lit(True), F.lit(False))))
        .groupBy(
            "customer_id", "by_order", normalize_text_key(group_key).alias("number")
        )
        .agg(
            F.sum(F.when(~is_order_grain, F.col("sales_amount"))).alias("amount"),
            F.min(order_date).alias("first"),
            F.max(order_date).alias("last"),
        )
        .withColumn("is_order", is_order_grain & number.isNotNull())
        .withColumn("product_number", F.when(~is_order_grain, number))
        .drop("by_order", "number")
    )
