"""Exact co-occurrence counts for item pairs in baskets of any size.

Pairs are generated within groups of bounded size. A small basket forms a single group.
Large baskets are first pruned by prefix filtering: a pair that shares k baskets also shares one
that is not among the k - 1 largest of either item. Each item is therefore excluded from those,
which eliminates a very large basket entirely. Co-occurrences in the excluded baskets are then
added back for the candidate pairs found elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators.dedupe import top_per_key
from stratamart.operators.joins import join_on
from stratamart.operators.rows import spread
from stratamart.session import materialize

ITEMS_PER_GROUP = 256

_PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, items_per_group: int = ITEMS_PER_GROUP
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_baskets`` baskets, from (basket, item) rows.

    Returns ``item_a`` < ``item_b``, the basket counts for the pair (``together``) and for each
    item (``with_a``, ``with_b``), and the ``lift``. Rows containing a null are ignored.
    """
    basket_items = basket_items.toDF("basket", "item").filter(
        F.isnotnull("basket") & F.isnotnull("item")
    )
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    is_large = F.col("size") > items_per_group
    basket_count, large_count = sizes.agg(F.count("*"), F.count_if(is_large)).first()

    if large_count:
        large_baskets = materialize(
            sizes.filter(is_large).select("basket"), "large-baskets"
        )
        large_basket_items = materialize(
            join_on(basket_items, large_baskets, ["basket"], "left_semi").distinct(),
            "members",
        )
        pairs = _small_basket_pairs(
            join_on(basket_items, large_baskets, ["basket"], "left_anti")
        )
        counts = _count_pairs_with_large_baskets(
            pairs, large_basket_items, min_baskets - 1, items_per_group
        )
    else:
        counts = _count_pairs(_small_basket_pairs(basket_items), "together")

    # Every item is also paired with itself, so the same pass computes its support count.
    counts = materialize(counts.filter(F.col("together") >= min_baskets), "pairs")
    is_self_pair = F.col("item_a") == F.col("item_b")
    frequent = counts.filter(~is_self_pair)
    support = counts.filter(is_self_pair).drop("item_b")
    for item, out in zip(_PAIR_COLUMNS, ("with_a", "with_b")):
        frequent = join_on(frequent, support.toDF(item, out), [item], "inner")
    support_product = F.col("with_a").cast("double") * F.col("with_b")
    return frequent.withColumn(
        "lift", F.col("together") * float(basket_count) / support_product
    )


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate each item pair once per basket, for baskets known to be small."""
    remaining_items = F.slice("items", F.col("place") + 1, F.size("items"))
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select("items", F.posexplode("items").alias("place", "item_a"))
        .select("item_a", F.explode(remaining_items).alias("item_b"))
    )


def _count_pairs_with_large_baskets(
    small_basket_pairs: DataFrame,
    large_basket_items: DataFrame,
    exclusions_per_item: int,
    items_per_group: int,
) -> DataFrame:
    """Return exact counts for all candidate pairs that pass prefix filtering."""
    with_sizes = join_on(
        large_basket_items,
        large_basket_items.groupBy("basket").count(),
        ["basket"],
        "inner",
    )
    excluded = top_per_key(
        with_sizes, ["item"], [F.desc("count"), "basket"], exclusions_per_item, "rank"
    )
    prefix_items = materialize(
        join_on(large_basket_items, excluded, ["basket", "item"], "left_anti"),
        "members",
    )
    pairs = small_basket_pairs.union(_tiled_pairs(prefix_items, items_per_group))
    candidates = materialize(_count_pairs(pairs, "found"), "pairs")

    excluded_baskets = excluded.groupBy("item").agg(F.collect_list("basket"))
    uncounted_pairs = candidates
    for item in _PAIR_COLUMNS:
        uncounted_pairs = join_on(
            uncounted_pairs,
            excluded_baskets.toDF(item, f"held_{item}"),
            [item],
            "inner",
        )
    uncounted_pairs = uncounted_pairs.withColumn(
        "basket", F.explode(F.array_union("held_item_a", "held_item_b"))
    )
    for item in _PAIR_COLUMNS:
        uncounted_pairs = join_on(
            uncounted_pairs,
            large_basket_items.toDF("basket", item),
            ["basket", item],
            "left_semi",
        )

    total_count = F.col("found") + F.coalesce("missed", F.lit(0))
    counts = join_on(
        candidates, _count_pairs(uncounted_pairs, "missed"), _PAIR_COLUMNS, "left"
    )
    return counts.select(*_PAIR_COLUMNS, total_count.alias("together"))


def _tiled_pairs(basket_items: DataFrame, items_per_group: int) -> DataFrame:
    """Generate each basket's item pairs, using one group per pair of item hash buckets."""
    bucket_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / items_per_group).alias("parts")
    )
    item_bucket = F.pmod(F.xxhash64("item"), F.col("parts"))
    other_bucket = F.col("other")
    return (
        join_on(basket_items, bucket_counts, ["basket"], "inner")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {
                "low": F.least(item_bucket, other_bucket),
                "high": F.greatest(item_bucket, other_bucket),
            }
        )
        .transform(spread, "basket", "low", "high")
        .groupBy("basket", "low", "high")
        .agg(
            F.collect_list(F.when(item_bucket <= other_bucket, F.col("item"))).alias(
                "lows"
            ),
            F.collect_list(F.when(item_bucket >= other_bucket, F.col("item"))).alias(
                "highs"
            ),
        )
        .withColumn("x", F.explode("lows"))
        .withColumn("y", F.explode("highs"))
        .filter((F.col("low") != F.col("high")) | (F.col("x") <= F.col("y")))
        .select(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"))
    )


def _count_pairs(pairs: DataFrame, out: str) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias(out))
