"""Identity resolution for duplicate customers that deduplication by id does not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.functions.text import normalize_text_key
from stratamart.operators.components import connected_components
from stratamart.operators.joins import (
    Lookup,
    distinct_keys,
    enrich,
    join_on,
    with_group_aggregates,
)
from stratamart.operators.rows import drop_null_keys, spread
from stratamart.operators.similarity import find_similar_text_pairs
from stratamart.session import materialize

# Approximate number of customers on each side of a tile when pairing customers by name.
CUSTOMERS_PER_TILE = 200

_BLOCKING_KEYS = ["last_name", "bdate"]
_NAME_KEYS = [*_BLOCKING_KEYS, "first_name"]


def resolve_identities(records: DataFrame) -> DataFrame:
    """Group the ids of raw customer records that are transitively linked by customer number."""
    return group_linked_ids(records, link_by_customer_number(records))


def link_by_customer_number(records: DataFrame) -> DataFrame:
    """Link each id to the minimum id per customer number, giving O(n) edges rather than O(n^2)."""
    customer_numbers = records.select(
        "cst_id", normalize_text_key("cst_key").alias("number")
    )
    valid_numbers = drop_null_keys(customer_numbers, ["cst_id"]).filter(
        F.col("number") != ""
    )
    return with_group_aggregates(
        valid_numbers, ["number"], F.min("cst_id").alias("smallest")
    ).drop("number")


def link_by_name(
    customers: DataFrame, demographics: DataFrame, max_edits: int
) -> DataFrame:
    """Link the same ids as ``find_likely_duplicates``, via one representative id per name."""
    candidates = _blocking_candidates(customers, demographics)
    representatives = candidates.groupBy(*_NAME_KEYS).agg(
        F.min("cst_id").alias("smallest")
    )
    fuzzy_matches = _join_name_attribute(
        find_similar_text_pairs(candidates, _BLOCKING_KEYS, "first_name", max_edits),
        representatives,
        "smallest",
    )
    exact_matches = join_on(candidates, representatives, _NAME_KEYS, "inner")
    return exact_matches.select("cst_id", "smallest").union(
        fuzzy_matches.select("smallest_a", "smallest_b")
    )


def group_linked_ids(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each customer id to the minimum id of its component in a two-column edge list."""
    components = connected_components(edges)
    groups = with_group_aggregates(
        components.toDF("customer_id", "component"),
        ["component"],
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return (
        distinct_keys(records, "cst_id", "customer_id")
        .join(groups, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def find_likely_duplicates(
    customers: DataFrame, demographics: DataFrame, max_edits: int
) -> DataFrame:
    """Pair cleaned customers with the same last name and birth date and a similar first name."""
    return duplicates_by_birth_date(customers, demographics, max_edits).distinct()


def duplicates_by_birth_date(
    customers: DataFrame, demographics: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``find_likely_duplicates`` pairs, once per ERP birth date they share.

    Each pair of distinct spellings is compared once, regardless of how many customers have them.
    Pairs for a name shared by thousands of customers are generated in tiles across many tasks.
    """
    candidates = _blocking_candidates(customers, demographics)
    tile_counts = candidates.groupBy(*_NAME_KEYS).agg(
        F.ceil(F.count("*") / CUSTOMERS_PER_TILE).alias("tiles")
    )
    ids_by_tile = (
        join_on(candidates, tile_counts, _NAME_KEYS, "inner")
        .groupBy(*_NAME_KEYS, F.pmod(F.xxhash64("cst_id"), "tiles").alias("tile"))
        .agg(F.collect_list("cst_id").alias("ids"))
    )
    fuzzy_matches = find_similar_text_pairs(
        candidates, _BLOCKING_KEYS, "first_name", max_edits
    )
    exact_matches = tile_counts.select(*_NAME_KEYS, "first_name", F.lit(0)).toDF(
        *fuzzy_matches.columns
    )
    tiles = _join_name_attribute(
        fuzzy_matches.union(exact_matches), tile_counts, "tiles"
    )
    for side in "ab":
        tile_index = F.explode(F.sequence(F.lit(0), F.col(f"tiles_{side}") - 1))
        tiles = tiles.withColumn(f"tile_{side}", tile_index)
        join_keys = [*_BLOCKING_KEYS, f"text_{side}", f"tile_{side}"]
        tiles = join_on(
            tiles, ids_by_tile.toDF(*join_keys, f"ids_{side}"), join_keys, "inner"
        )
    return (
        spread(tiles, *_BLOCKING_KEYS, "text_a", "text_b", "tile_a", "tile_b")
        .select("distance", "ids_b", F.explode("ids_a").alias("one"))
        .select("distance", "one", F.explode("ids_b").alias("other"))
        .filter((F.col("distance") > 0) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("customer_id_a"),
            F.greatest("one", "other").alias("customer_id_b"),
            F.col("distance").alias("name_distance"),
        )
    )


def _join_name_attribute(pairs: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """Look up a column of ``names`` for ``text_a`` and ``text_b``, suffixed ``_a`` and ``_b``."""
    for side in "ab":
        join_keys = [*_BLOCKING_KEYS, f"text_{side}"]
        pairs = join_on(
            pairs, names.toDF(*join_keys, f"{column}_{side}"), join_keys, "inner"
        )
    return pairs


def _blocking_candidates(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return customers who share a blocking key (last name, birth date) with another customer."""
    normalized = _normalize_customer_names(customers, demographics)
    shared_keys = normalized.groupBy(*_BLOCKING_KEYS).count().filter(F.col("count") > 1)
    return materialize(
        join_on(normalized, shared_keys, _BLOCKING_KEYS, "left_semi"), "namesakes"
    )


def _normalize_customer_names(
    customers: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Return uppercased names per customer and birth date, skipping incomplete names."""
    named_customers = customers.filter(
        (F.col("cst_firstname") != "") & (F.col("cst_lastname") != "")
    )
    birth_dates = (
        demographics.select(normalize_text_key("cid").alias("cid"), "bdate")
        .dropna()
        .distinct()
    )
    return enrich(
        named_customers, Lookup(birth_dates, "cst_key", "cid", ["bdate"]), how="inner"
    ).select(
        "cst_id",
        F.upper("cst_firstname").alias("first_name"),
        F.upper("cst_lastname").alias("last_name"),
        "bdate",
    )
