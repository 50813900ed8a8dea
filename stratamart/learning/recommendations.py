"""Next-purchase product recommendations for each buyer.

The model mixes popularity within a customer's favourite category with overall popularity, both
measured by number of buyers. The category's weight grows with the customer's sales lines in it.
The exact top products are therefore near the top of two best-seller lists, the favourite
category's and the overall one, which avoids cross joining customers with the whole catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions.text import normalize_text_key
from stratamart.learning.buyers import of_known_customers
from stratamart.operators.dedupe import top_per_key
from stratamart.operators.joins import join_on
from stratamart.operators.numbering import running_totals
from stratamart.operators.rows import spread
from stratamart.session import materialize

# Weight of the overall popularity prior, as a pseudo-count of the customer's sales lines.
PRIOR_LINES = 20
PLACES_PER_SLICE = 1_000


def recommend(
    sales: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date, k: int
) -> DataFrame:
    """Return the top ``k`` products per buyer that only others have bought before ``cutoff``.

    ``products`` holds product numbers in ``prd_key`` and their categories in ``cat_id``.
    """
    history = materialize(_purchases(sales, customers, products, cutoff), "purchases")
    ranked = materialize(_rank_best_sellers(history), "best-sellers")
    candidates = (
        join_on(
            _generate_candidates(history, ranked, k),
            ranked.drop("list"),
            ["place"],
            "inner",
        )
        .filter(F.isnotnull("list") | (F.col("category") != F.col("favourite")))
        .withColumn("score", F.col("appeal") * F.col("buyers"))
    )
    unpurchased = join_on(
        candidates, history, ["customer_id", "product_number"], "left_anti"
    )
    order_by = [F.desc("score"), "product_number"]
    top_k = top_per_key(unpurchased, ["customer_id"], order_by, k, "suggestion_rank")
    return top_k.select("customer_id", "suggestion_rank", "product_number")


def _purchases(
    sales: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Count sales lines before ``cutoff`` per known customer and product, adding its category."""
    catalogue = (
        products.filter(F.isnotnull("prd_key"))
        .groupBy(normalize_text_key("prd_key").alias("product_number"))
        .agg(F.min(normalize_text_key("cat_id")).alias("category"))
    )
    return (
        sales.filter(F.col("sls_order_dt") < F.lit(cutoff))
        .groupBy(
            F.col("sls_cust_id").alias("customer_id"),
            normalize_text_key("sls_prd_key").alias("product_number"),
        )
        .agg(F.count("*").alias("lines"))
        .transform(of_known_customers, customers)
        .transform(join_on, catalogue, ["product_number"], "inner")
    )


def _category_and_overall_keys(category: str) -> Column:
    """Explode into two best-seller list keys: the category, and null for the overall list."""
    return F.explode(F.array(category, F.lit(None)))


def _rank_best_sellers(history: DataFrame) -> DataFrame:
    """Rank each list by descending buyer count. ``place`` is a row number across all lists."""
    entries = (
        history.groupBy("category", "product_number")
        .agg(F.count("*").alias("buyers"), (-F.count("*")).alias("shortfall"))
        .withColumn("list", _category_and_overall_keys("category"))
    )
    ranked = running_totals(
        entries, ["list", "shortfall", "product_number"], {"place": F.lit(1)}
    )
    return ranked.drop("shortfall")


def _customer_preferences(history: DataFrame) -> DataFrame:
    """Return each customer's top category, their line and product counts in it, and total products."""
    return (
        history.groupBy("customer_id", F.col("category").alias("favourite"))
        .agg(F.sum("lines").alias("lines"), F.count("*").alias("owned_there"))
        .groupBy("customer_id")
        .agg(
            F.max(F.struct("lines", "favourite", "owned_there")).alias("top"),
            F.sum("owned_there").alias("owned"),
        )
        .select("customer_id", "top.*", "owned")
    )


def _generate_candidates(history: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Generate candidate ranks for each customer, with the per-buyer score weight (``appeal``).

    Taking ``k`` ranks plus one per product already purchased from a list leaves ``k`` unpurchased
    ones if the list is long enough. Long ranges are sliced to distribute them across tasks.
    """
    list_stats = ranked.groupBy("list").agg(
        F.min("place").alias("top"),
        F.max("place").alias("end"),
        F.sum("buyers").alias("buyers"),
    )
    in_favourite = F.isnotnull("list")
    category_weight = F.when(in_favourite, F.col("lines") / F.col("buyers")).otherwise(
        0
    )
    prior_weight = PRIOR_LINES / history.agg(F.count("*")).scalar()
    n_purchased = F.when(in_favourite, F.col("owned_there")).otherwise(F.col("owned"))
    last_rank = F.least("end", F.col("top") + n_purchased + k - 1)
    slice_end = F.least("last", F.col("start") + PLACES_PER_SLICE - 1)
    return (
        _customer_preferences(history)
        .withColumn("list", _category_and_overall_keys("favourite"))
        .transform(join_on, list_stats, ["list"], "inner")
        .withColumns({"appeal": category_weight + prior_weight, "last": last_rank})
        .withColumn(
            "start", F.explode(F.sequence("top", "last", F.lit(PLACES_PER_SLICE)))
        )
        .transform(spread, "customer_id", "start")
        .withColumn("place", F.explode(F.sequence("start", slice_end)))
        .select("customer_id", "favourite", "list", "appeal", "place")
    )
