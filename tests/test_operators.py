"""Test the skew-resistant operators against naive reference implementations."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratamart.operators import joins
from stratamart.operators.baskets import frequent_pairs
from stratamart.operators.components import connected_components
from stratamart.operators.copies import (
    COPY_COUNT_COLUMN,
    collapse_duplicates,
    expand_counted_rows,
)
from stratamart.operators.dedupe import duplicates_per_key, first_per_key
from stratamart.operators.history import add_end_dates, join_as_of
from stratamart.operators.joins import Lookup, enrich, flag_key_exists
from stratamart.operators.numbering import running_totals, add_surrogate_key
from stratamart.operators.similarity import find_similar_text_pairs
from stratamart.operators.sketches import find_frequent_values
from tests.support import make_df, sorted_rows, settings


@pytest.fixture
def random() -> Random:
    return Random(7)


def random_date(random: Random, span_days: int) -> date | None:
    return (
        None
        if random.random() < 0.1
        else date(2022, 1, 1) + timedelta(random.randrange(span_days))
    )


@pytest.mark.parametrize("partitions", [1, 50])
def test_surrogate_keys_follow_sort_order_regardless_of_partitioning(
    spark, random, partitions
):
    rows = [
        (random.choice([None, *range(300)]), random.choice([None, *"aBé"]))
        for _ in range(900)
    ]
    rows += [(5, "copy")] * 2_500
    no_reuse_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.exchange.reuse": False,
    }
    with settings(spark, no_reuse_conf):
        df = make_df(spark, "a int, b string", rows).repartition(partitions)
        expected = [
            (row_number, *row)
            for row_number, row in enumerate(sorted_rows(rows), start=1)
        ]
        assert sorted_rows(add_surrogate_key(df, ["a"], "number")) == expected


def test_numbering_expansion_and_collapse_respect_copy_counts(spark):
    counted_df = make_df(
        spark,
        f"a int, {COPY_COUNT_COLUMN} bigint",
        [(2, 1_001), (None, 1), (2, 3), (1, 1_000)],
    )
    values = [None] + [1] * 1_000 + [2] * 1_004
    assert sorted_rows(add_surrogate_key(counted_df, ["a"], "number")) == list(
        enumerate(values, start=1)
    )
    assert sorted_rows(expand_counted_rows(counted_df)) == [
        (value,) for value in values
    ]
    assert sorted_rows(collapse_duplicates(counted_df)) == [
        (None, 1),
        (1, 1_000),
        (2, 1_004),
    ]


def test_running_totals_accumulate_across_range_partitions(spark, random):
    values = [random.randint(-50, 50) for _ in range(2_000)]
    df = make_df(spark, "place int, value int", enumerate(values))
    totals_df = running_totals(df, ["place"], {"sum": F.col("value"), "rank": F.lit(1)})
    assert sorted_rows(totals_df.select("rank", "sum")) == list(
        enumerate(accumulate(values), start=1)
    )


def test_sharded_end_dates_match_single_window_per_key(spark, random):
    keys = [None, "a", "A ", "b"]
    rows = [
        (random.choice(keys), random_date(random, 9), random.randrange(3))
        for _ in range(800)
    ]
    df = make_df(spark, "key string, start date, tie int", rows).repartition(7)
    window = Window.partitionBy(F.upper(F.rtrim("key"))).orderBy("start", "tie")
    expected_df = df.withColumn("end", F.lead("start").over(window) - 1)
    assert sorted_rows(
        add_end_dates(df, ["key"], "start", "end", ["tie"])
    ) == sorted_rows(expected_df)


def test_union_of_deduplicated_and_duplicate_rows_equals_input(spark, random):
    rows = [
        (random.choice([None, 1, 1, 2, 3]), random.randrange(4)) for _ in range(300)
    ]
    df = make_df(spark, "key int, value int", rows + [(9, 0)]).repartition(7)
    deduped_df = first_per_key(df, ["key"], ["value"])
    duplicates_df = duplicates_per_key(df, ["key"], ["value"])
    assert sorted_rows(deduped_df) == [(key, 0) for key in (None, 1, 2, 3, 9)]
    assert sorted_rows(deduped_df.union(duplicates_df)) == sorted_rows(df)


def test_as_of_join_finds_latest_change_across_time_buckets(spark, random):
    keys = [None, "a", "b", "c"]
    changes = [
        (random.choice(keys[:3]), random_date(random, 700), n) for n in range(400)
    ]
    events = [(random.choice(keys), random_date(random, 800)) for _ in range(300)]

    def get_value_as_of(key, day):
        prior_changes = [
            (s, v) for k, s, v in changes if key and k == key and s and day and s <= day
        ]
        return max(prior_changes, default=(None, None))[1]

    joined_df = join_as_of(
        make_df(spark, "item string, day date", events),
        "item",
        "day",
        make_df(spark, "key string, start date, value int", changes),
        "key",
        "start",
    )
    assert sorted_rows(joined_df) == sorted_rows(
        [(*event, get_value_as_of(*event)) for event in events]
    )


def test_lookups_fan_out_but_flags_do_not_and_null_keys_never_match(spark):
    base_df = make_df(spark, "key string", [("a ",), (" a",), (None,), ("",)])
    lookup_df = make_df(
        spark, "id string, value int", [("A", 1), ("a", 2), (None, 3), (" ", 4)]
    )
    assert sorted_rows(
        enrich(base_df, Lookup(lookup_df, "key", "id", ["value"]))
    ) == sorted_rows([(None, None), ("", 4), (" a", None), ("a ", 1), ("a ", 2)])
    assert sorted_rows(
        flag_key_exists(base_df, "key", lookup_df, "id", "known")
    ) == sorted_rows([(None, False), ("", True), (" a", False), ("a ", True)])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_lookup(spark, monkeypatch, how):
    # One row per salt bucket leaves some buckets empty, and the third hot key stays unsalted.
    monkeypatch.setattr(joins, "ROWS_PER_PART", 1)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    ids = ["a"] * 9 + ["A "] * 9 + ["b"] * 7 + ["c"] * 5 + ["d"] + [None] * 20
    lookup_df = make_df(spark, "number int, id string", enumerate(ids))
    base_df = make_df(spark, "key string", [(key,) for key in [*"aabcde", None]])
    unsalted, salted = (
        Lookup(lookup_df, "key", "id", ["number"], salt) for salt in (None, "number")
    )
    assert sorted_rows(enrich(base_df, salted, how=how)) == sorted_rows(
        enrich(base_df, unsalted, how=how)
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_with_large_baskets(spark, random, min_baskets):
    sizes = [60, 45, 30, 12, 12, 9] + [random.randint(1, 5) for _ in range(150)]
    baskets = [sorted(random.sample(range(70), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    rows += random.choices(rows, k=40) + [(None, 1), (999, None)]

    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    df = make_df(spark, "basket int, item int", rows)
    assert sorted_rows(
        frequent_pairs(df, min_baskets, items_per_group=8)
    ) == sorted_rows(expected)


def test_oversized_basket_is_counted_without_enumerating_its_pairs(spark):
    large_basket_df = spark.range(200_000).select(F.lit(0), "id")
    small_baskets_df = make_df(
        spark, "basket int, item bigint", [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)]
    )
    assert sorted_rows(frequent_pairs(small_baskets_df.union(large_basket_df), 3)) == [
        (5, 6, 3, 3, 3, 1.0)
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark, random):
    chain = random.sample(range(-500, 500), 300)
    star = list(range(1_000, 1_200))
    pairs = [(node, node + 1) for node in range(2_000, 2_020, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *[(node, star[7]) for node in star],
        *pairs,
        *pairs,
        (None, 1),
    ]

    labels_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    nodes_by_component = defaultdict(list)
    for node, component in sorted_rows(labels_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, star, *pairs])
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_finds_all_pairs_within_edit_distance_for_any_text_length(
    spark, random, max_distance
):
    def apply_random_edits(text: str) -> str:
        for _ in range(random.randrange(4)):
            pos = random.randrange(len(text) + 1)
            text = (
                text[:pos]
                + random.choice(["", "a", "é", "𝒜"])
                + text[pos + random.randrange(2) :]
            )
        return text

    originals = [
        "".join(random.choices("abé", k=n)) for n in (1, 3, 8, 30, 32, 33, 35, 120)
    ]
    texts = sorted({apply_random_edits(text) for text in originals for _ in range(25)})
    all_pairs_df = make_df(spark, "a string, b string", combinations(texts, 2))
    distances_df = all_pairs_df.withColumn("distance", F.levenshtein("a", "b"))

    rows = [(1, text) for text in texts * 2] + [(2, texts[0]), (1, None)]
    df = make_df(spark, "block int, text string", rows)
    actual_df = find_similar_text_pairs(df, ["block"], "text", max_distance)
    expected_df = distances_df.filter(F.col("distance") <= max_distance)
    assert sorted_rows(actual_df.drop("block")) == sorted_rows(expected_df)


def test_finds_frequent_values_in_long_tailed_data(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 100 == 0, -1)
        .when(row_id < 1_100, -2)
        .when(row_id % 3 > 0, row_id)
    )
    frequent_df = find_frequent_values(
        spark.range(100_000).select(value.alias("key")), share=0.01
    )
    assert sorted_rows(frequent_df) == [
        ("key", "-1", pytest.approx(1_000, abs=100)),
        ("key", "-2", pytest.approx(1_089, abs=100)),
    ]
