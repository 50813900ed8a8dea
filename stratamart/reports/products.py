"""Product reports. Sales are aggregated by product number before the dimension join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.functions.text import normalize_text_key
from stratamart.operators.baskets import frequent_pairs
from stratamart.operators.cleansing import fill_nulls
from stratamart.operators.copies import weighted_count, weighted_sum
from stratamart.operators.dedupe import top_per_key
from stratamart.operators.history import join_as_of
from stratamart.operators.joins import Lookup, enrich
from stratamart.operators.numbering import running_totals
from stratamart.plans.star import StarSchema
from stratamart.session import materialize


def revenue_ranking(star: StarSchema) -> DataFrame:
    """Rank current products by revenue, with buyers, units and cumulative revenue share."""
    product_number = normalize_text_key("product_number").alias("product_number")
    purchases = star.lines.groupBy(product_number, "customer_id").agg(
        F.sum("quantity").alias("units"), F.sum("sales_amount").alias("amount")
    )
    measures = {
        "customers": weighted_count(F.col("has_customer")),
        "quantity": weighted_sum("units"),
        "sales_amount": weighted_sum("amount"),
    }
    product_sales = (
        star.with_customers(purchases)
        .groupBy("product_number")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    products = (
        star.dim_products.select("product_key", "product_number", "category")
        .transform(
            enrich,
            Lookup(product_sales, "product_number", "product_number", list(measures)),
        )
        .transform(fill_nulls, dict.fromkeys(measures, 0))
        .transform(materialize, "product-totals")
    )
    ranked = running_totals(
        products.withColumn("shortfall", -F.col("sales_amount")),
        order=["shortfall", "product_key"],
        totals={"sales_rank": F.lit(1), "running_amount": F.col("sales_amount")},
    )
    share = F.try_divide("running_amount", products.agg(F.sum("sales_amount")).scalar())
    return ranked.select(*products.columns, "sales_rank", share.alias("running_share"))


def top_by_country(star: StarSchema, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by revenue in each country."""
    country_sales = (
        star.with_customers(star.lines, "country")
        .groupBy("country", normalize_text_key("product_number").alias("number"))
        .agg(weighted_sum("sales_amount").alias("sales_amount"))
    )
    product_columns = ["product_key", "product_number", "product_name"]
    product_lookup = Lookup(
        star.dim_products, "number", "product_number", product_columns
    )
    products = enrich(country_sales, product_lookup, how="inner")
    sort_order = [F.desc("sales_amount"), "product_key"]
    top_products = top_per_key(products, ["country"], sort_order, top_n, "sales_rank")
    return top_products.select(
        "country", "sales_rank", *product_columns, "sales_amount"
    )


def margins_at_historic_cost(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each cleaned sales line's margin using the product version valid on its order date.

    Cleaned histories have no gaps and their last version is open-ended. After dropping versions
    that end before they start, the valid version is the latest to start on or before that date.
    """
    valid_versions = versions.filter(
        F.isnull("prd_end_dt") | (F.col("prd_end_dt") >= F.col("prd_start_dt"))
    )
    costs = valid_versions.select(
        "prd_key", "prd_start_dt", "prd_id", F.col("prd_cost").alias("unit_cost")
    )
    lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    with_costs = join_as_of(
        lines, "sls_prd_key", "sls_order_dt", costs, "prd_key", "prd_start_dt"
    )
    cost = F.col("sls_quantity").cast("bigint") * F.col("unit_cost")
    return with_costs.withColumn("margin", F.col("sls_sales") - cost)


def frequent_product_pairs(sales: DataFrame, min_orders: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    lines = sales.select(
        normalize_text_key("sls_ord_num"), normalize_text_key("sls_prd_key")
    )
    return frequent_pairs(lines, min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )
