"""Tests that per-task memory usage does not grow with table size."""

import re
from datetime import date
from hashlib import sha256

import pytest

from stratamart import schemas, session
from stratamart.incremental.queries import upsert_customers
from stratamart.learning import buyers
from stratamart.learning.recommendations import _purchases
from stratamart.plans.cleaning import read_cleaned, split_product_key
from stratamart.quality.queries import orphan_sales_keys
from stratamart.reports.queries import market_sales_cube
from stratamart.sources.parquet import read_table
from tests.support import get_physical_plan, settings, write_tables

DAY = date(2024, 1, 1)


@pytest.fixture(scope="module")
def megabytes(tmp_path_factory) -> str:
    """Write tables of a few MB each, which Spark by default broadcasts on size estimates alone."""
    # Synthetic customers and orders use hashes as keys so that the files do not compress.
    hashed_keys = list(
        enumerate(sha256(str(n).encode()).hexdigest() for n in range(50_000))
    )
    customers = [(n, key, "Ann", "Roe", "S", "F", DAY) for n, key in hashed_keys]
    rows_by_table = {
        schemas.CUSTOMERS: customers,
        schemas.CUSTOMER_DELTA: [
            (-1 - n, *attributes, DAY) for n, *attributes in customers
        ],
        schemas.PRODUCTS: [
            (n, f"AA-01-{key}", "Tent", 5, "M", DAY, None) for n, key in hashed_keys
        ],
        schemas.SALES: [
            ("SO1", key, n, 20230305, 0, 0, 20, 2, 10) for n, key in hashed_keys
        ],
        schemas.DEMOGRAPHICS: [(key, DAY, "F") for _, key in hashed_keys],
        schemas.LOCATIONS: [(key, "DE") for _, key in hashed_keys],
    }
    return write_tables(tmp_path_factory.mktemp("megabytes"), rows_by_table)


@pytest.fixture
def own_broadcast_limit(spark):
    """Set Spark's default broadcast threshold explicitly so the library does not override it."""
    with settings(spark, {session.ESTIMATED_BROADCAST_SETTING: "10m"}):
        yield


def test_purchase_histories_do_not_broadcast_customers_or_products(spark, megabytes):
    sales_df = read_cleaned(spark, megabytes, schemas.SALES)
    customers_df = read_table(spark, megabytes, schemas.CUSTOMERS)
    products_df = split_product_key(read_table(spark, megabytes, schemas.PRODUCTS))
    assert "Broadcast" not in get_physical_plan(
        _purchases(sales_df, customers_df, products_df, DAY)
    )


def test_shuffle_partitions_scale_with_largest_source(spark, megabytes, monkeypatch):
    monkeypatch.setattr(session, "SOURCE_BYTES_PER_PARTITION", 100_000)
    new_session = spark.newSession()
    read_table(new_session, megabytes, schemas.SALES)
    read_table(new_session, megabytes, schemas.CATEGORIES)
    assert 20 < session.get_shuffle_partitions(new_session) < 100
    session.scale_shuffle_partitions(new_session, 50_000_000)
    assert session.get_shuffle_partitions(new_session) == 500


def test_user_configured_partitions_and_broadcast_threshold_are_preserved(spark):
    new_session = spark.newSession()
    new_session.conf.set(session.INITIAL_PARTITIONS_SETTING, 16)
    new_session.conf.set(session.ESTIMATED_BROADCAST_SETTING, -1)
    session.scale_shuffle_partitions(session.apply_join_settings(new_session), 1 << 40)
    assert session.get_shuffle_partitions(new_session) == 16
    threshold_keys = [
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
        session.ESTIMATED_BROADCAST_SETTING,
    ]
    assert [new_session.conf.get(key, None) for key in threshold_keys] == [None, "-1"]


def test_large_sales_file_is_split_into_partitions_on_single_core(spark, tmp_path):
    sales_df = spark.range(0, 600_000, 1, 1).selectExpr(
        "sha2(string(id), 256) AS sls_ord_num"
    )
    sales_df.write.parquet(f"{tmp_path}/{schemas.SALES}.parquet", compression="none")
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", 1)
    assert (
        read_table(new_session, str(tmp_path), schemas.SALES).rdd.getNumPartitions()
        == 3
    )


def test_segmentation_does_not_broadcast_customers(spark, megabytes, monkeypatch):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return session.materialize(df, purpose)

    monkeypatch.setattr(buyers, "materialize", materialize_spy)
    sales_df = read_cleaned(spark, megabytes, schemas.SALES)
    buyers.segment_buyers(
        sales_df, read_table(spark, megabytes, schemas.CUSTOMERS), DAY, 5
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_market_cube_broadcasts_only_categories(spark, megabytes):
    assert (
        get_physical_plan(market_sales_cube(spark, megabytes)).count(
            "BroadcastExchange"
        )
        == 1
    )


def test_orphan_key_check_does_not_broadcast_dimension_keys(spark, megabytes):
    assert "Broadcast" not in get_physical_plan(orphan_sales_keys(spark, megabytes))


def test_customer_upsert_does_not_broadcast_customers(spark, megabytes):
    assert "Broadcast" not in get_physical_plan(upsert_customers(spark, megabytes))


@pytest.mark.usefixtures("own_broadcast_limit")
def test_buyer_join_broadcasts_customers_only_when_small(spark, megabytes, tmp_path):
    order_days_df = buyers.order_days(
        read_cleaned(spark, megabytes, schemas.SALES), DAY
    )
    for data_dir, expect_broadcast in {
        megabytes: False,
        write_tables(tmp_path / "5% a+b", {}): True,
    }.items():
        matched_df = buyers.of_known_customers(
            order_days_df, read_table(spark, data_dir, schemas.CUSTOMERS)
        )
        assert ("Broadcast" in get_physical_plan(matched_df)) == expect_broadcast


@pytest.mark.usefixtures("own_broadcast_limit")
def test_orphan_key_check_aggregates_before_join_regardless_of_threshold(
    spark, megabytes
):
    plan = get_physical_plan(orphan_sales_keys(spark, megabytes))
    assert "Broadcast" not in plan
    assert plan.index("Join") < plan.index("Aggregate")


@pytest.mark.usefixtures("own_broadcast_limit")
def test_customer_upsert_does_not_broadcast_regardless_of_threshold(spark, megabytes):
    assert "Broadcast" not in get_physical_plan(upsert_customers(spark, megabytes))


@pytest.mark.usefixtures("own_broadcast_limit")
def test_market_cube_uses_fixed_partition_count_and_does_not_broadcast_erp_rows(
    spark, megabytes
):
    plan = get_physical_plan(market_sales_cube(spark, megabytes))
    assert re.search(r"hashpartitioning\(order#\d+, \d+\), REPARTITION_BY_NUM", plan)
    assert not re.search("BroadcastHashJoin.*cst_key", plan)
