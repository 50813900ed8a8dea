"""Test that sales rows are shuffled only when necessary."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from stratamart import schemas
from stratamart.incremental import change_feed
from stratamart.incremental import queries as merges
from stratamart.operators import joins
from stratamart.operators.joins import Lookup, enrich
from stratamart.plans import queries as warehouse
from stratamart.plans.star import StarSchema
from stratamart.plans.warehouse import Warehouse
from stratamart.reports.queries import customer_report
from stratamart.sources import tables
from stratamart.sources.parquet import make_folder_reader, stream_table
from stratamart.streaming.ingest import FactStream
from tests.support import (
    assert_results_equal,
    run_sql_definition,
    make_df,
    get_physical_plan,
    sorted_rows,
    settings,
    write_tables,
)

UNKNOWN_PRODUCTS = ["P9", None]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    # Synthetic customers and orders, heavily skewed towards one product.
    def make_sales_row(order_number, product, price=10):
        return (
            order_number,
            product,
            1,
            20240305,
            20240306,
            20240310,
            2 * price,
            2,
            price,
        )

    products = ["P1", "p1 "] * 100 + UNKNOWN_PRODUCTS
    rows_by_table = {
        schemas.CUSTOMERS: [(1, "K1", "Ann", "Roe", "S", "F", date(2024, 1, 1))],
        schemas.PRODUCTS: [(1, "AA-01-P1", "Tent", 5, "M", date(2023, 1, 1), None)],
        schemas.SALES: [
            make_sales_row(f"SO{n}", product) for n, product in enumerate(products)
        ],
        schemas.SALES_DELTA: [
            (*make_sales_row("SO0", "P1", price=11), date(2025, 1, 2))
        ],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), rows_by_table)


@pytest.fixture
def sent_by_product(monkeypatch) -> list:
    """Capture the sales DataFrames shuffled for the product dimension join."""
    shuffled_dfs = []
    original_join = joins._salted_join

    def salted_join_spy(left, right, lookup, how):
        if lookup.key == "product_number":
            left = left.observe("sent", F.count("*")) if left.isStreaming else left
            shuffled_dfs.append(left)
        return original_join(left, right, lookup, how)

    monkeypatch.setattr(joins, "_salted_join", salted_join_spy)
    return shuffled_dfs


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hot_key_rows_respect_size_limit_and_preserve_join_result(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "FREQUENT_BYTES", 1_000)
    base_df = make_df(spark, "key string", [("a ",)] * 50 + [("b",), ("c",), (None,)])
    lookup_df = make_df(
        spark, "id string, value int", [("A", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    plain_lookup = Lookup(lookup_df, "key", "id", ["value"])
    hot_rows = sorted_rows(joins.hot_key_rows(base_df, plain_lookup))
    assert hot_rows == [("A", 1), ("a", 2)]
    split_lookup = replace(
        plain_lookup, frequent=make_df(spark, lookup_df.schema, hot_rows)
    )
    assert sorted_rows(enrich(base_df, split_lookup, how=how)) == sorted_rows(
        enrich(base_df, plain_lookup, how=how)
    )


def test_export_does_not_shuffle_hot_keys_by_product(spark, shop, sent_by_product):
    assert_results_equal(
        warehouse.export_gold_csv(spark, shop),
        run_sql_definition(shop, "export_gold_csv"),
    )
    assert [df.count() for df in sent_by_product] == [len(UNKNOWN_PRODUCTS)]


def test_fact_stream_does_not_shuffle_hot_keys_by_product(
    spark, shop, sent_by_product, tmp_path
):
    job = FactStream(spark, str(tmp_path), StarSchema.over_folder(spark, shop))
    query = job.start(stream_table(spark, shop, schemas.SALES))
    query.awaitTermination()
    assert_results_equal(job.result(), run_sql_definition(shop, "stream_fact_sales"))
    assert list(query.recentProgress[0].observedMetrics["sent"]) == [
        len(UNKNOWN_PRODUCTS)
    ]


def test_store_star_schema_does_not_shuffle_hot_keys_by_product(
    spark, shop, sent_by_product
):
    assert_results_equal(
        warehouse.store_star_schema(spark, shop),
        run_sql_definition(shop, "store_star_schema"),
    )
    assert [df.count() for df in sent_by_product] == [len(UNKNOWN_PRODUCTS)]


def test_merged_fact_does_not_shuffle_hot_keys_by_product(
    spark, shop, sent_by_product, monkeypatch
):
    monkeypatch.setattr(tables, "SCREENED_FROM_BYTES", 1)
    assert_results_equal(
        merges.merged_fact_sales(spark, shop),
        run_sql_definition(shop, "merged_fact_sales"),
    )
    assert [df.count() for df in sent_by_product] == [len(UNKNOWN_PRODUCTS)]


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(("words", "most_compared"), [(1_024, 150), (1, 2_000)])
def test_bloom_filter_join_is_exact_regardless_of_saturation(
    spark, monkeypatch, how, words, most_compared
):
    left = spark.range(2_000).selectExpr("nullif(id % 1000, 0) AS key", "id")
    right = spark.range(100).selectExpr("nullif(int(id % 50), 0) AS key")
    input_counts, original_join = [], joins.join_on

    def join_spy(df, *args):
        input_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    monkeypatch.setattr(joins, "join_on", join_spy)
    actual_df = joins.bloom_filter_join(left, right, "key", how)
    assert sorted_rows(actual_df) == sorted_rows(
        original_join(left, right, ["key"], how)
    )
    assert 100 <= sum(input_counts) <= most_compared


def test_change_feed_skips_rows_shared_by_both_versions(spark, shop, monkeypatch):
    input_counts = []
    original_changed_rows = change_feed.changed_rows

    def changed_rows_spy(old_df, new_df):
        input_counts.append(old_df.count() + new_df.count())
        return original_changed_rows(old_df, new_df)

    monkeypatch.setattr(tables, "SCREENED_FROM_BYTES", 1)
    monkeypatch.setattr(change_feed, "changed_rows", changed_rows_spy)
    assert_results_equal(
        merges.load_change_feed(spark, shop),
        run_sql_definition(shop, "load_change_feed"),
    )
    assert sorted(input_counts) == [0, 0, 2]


def collect_shuffle_stats(df) -> list[tuple[set[str], int]]:
    """Execute ``df`` and return each shuffle's columns and row count, excluding subqueries."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((set(node.schema().fieldNames()), row_count))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "ReusedExchange":
            nodes.append(node.child())
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return shuffles


@pytest.fixture(scope="module")
def gold(spark, shop):
    scratch_warehouse = Warehouse.scratch(spark)
    scratch_warehouse.load_silver(
        schemas.FULL_LOAD_TIME, bronze=make_folder_reader(spark, shop)
    )
    scratch_warehouse.publish_gold()
    return scratch_warehouse.gold


def test_fact_view_shuffles_hot_keys_once_and_prunes_customer_names(spark, shop, gold):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        fact_df = gold.read("fact_sales")
        shuffles = collect_shuffle_stats(fact_df)
        assert_results_equal(fact_df, run_sql_definition(shop, "fact_sales"))
    sales_row_counts = sorted(
        row_count for columns, row_count in shuffles if "order_number" in columns
    )
    assert sales_row_counts == [len(UNKNOWN_PRODUCTS), 202]
    assert not any("first_name" in columns for columns, _ in shuffles)


def test_customer_view_count_skips_surrogate_key_generation(gold):
    assert "Window" not in get_physical_plan(
        gold.read("dim_customers").groupBy().count()
    )


def test_customer_report_prunes_columns_before_surrogate_key_generation(spark, shop):
    shuffles = collect_shuffle_stats(customer_report(spark, shop))
    assert any("country" in columns for columns, _ in shuffles)
    assert not any(columns & {"first_name", "birthdate"} for columns, _ in shuffles)
