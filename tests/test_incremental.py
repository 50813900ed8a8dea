"""Tests that incremental merges are idempotent and independent of how the input is batched."""

import pytest
from pyspark.sql import functions as F

from stratamart import schemas
from stratamart.incremental.customers import CustomerKeyMap, CustomerTable
from stratamart.incremental.late_dimensions import LateDimensionBuffer
from stratamart.incremental.products import ProductHistory
from stratamart.incremental.sales import MonthlyTotals, SalesTable
from stratamart.plans.cleaning import clean_sales
from stratamart.sources.parquet import TableReader, make_folder_reader
from tests.awkward_data import EXTRACT_DATES
from tests.support import (
    assert_results_equal,
    run_sql_definition,
    sorted_rows,
    stopped_before_publishing,
)

FIRST, MIDDLE, LAST = EXTRACT_DATES


@pytest.fixture
def read(spark, awkward_data) -> TableReader:
    return make_folder_reader(spark, awkward_data)


def extract(df, extract_date):
    return df.filter(F.col("extract_date") == extract_date)


def test_customer_merge_is_idempotent(spark, tmp_path, awkward_data, read):
    table = CustomerTable(spark, str(tmp_path))
    table.merge(read(schemas.CUSTOMERS), schemas.FULL_LOAD_TIME)
    with stopped_before_publishing(table.log):
        table.merge(read(schemas.CUSTOMER_DELTA), schemas.DELTA_LOAD_TIME)
    assert_results_equal(
        table.read(), run_sql_definition(awkward_data, "silver_customers")
    )

    table.merge(read(schemas.CUSTOMER_DELTA), schemas.DELTA_LOAD_TIME)
    table.merge(
        read(schemas.CUSTOMER_DELTA), schemas.DELTA_LOAD_TIME.replace(year=2030)
    )
    assert_results_equal(
        table.read(),
        run_sql_definition(awkward_data, "upsert_customers").drop_columns(
            "change_type"
        ),
    )


def test_failed_or_replayed_loads_do_not_skip_or_reuse_surrogate_keys(
    spark, tmp_path, awkward_data, read
):
    key_map = CustomerKeyMap(spark, str(tmp_path))
    key_map.extend(read(schemas.CUSTOMERS), 1)
    with stopped_before_publishing(key_map.log):
        key_map.extend(read(schemas.CUSTOMER_DELTA), 2)
    for load_number in (2, 3):
        key_map.extend(read(schemas.CUSTOMER_DELTA), load_number)
    assert_results_equal(
        key_map.read(), run_sql_definition(awkward_data, "stable_customer_keys")
    )


def test_product_merge_handles_out_of_order_and_replayed_versions(
    spark, tmp_path, awkward_data, read
):
    history = ProductHistory(spark, str(tmp_path))
    history.add(read(schemas.PRODUCTS))
    with stopped_before_publishing(history.log):
        history.merge(read(schemas.PRODUCT_DELTA))
    for day in (LAST, FIRST, LAST, MIDDLE):
        history.merge(extract(read(schemas.PRODUCT_DELTA), day))
    assert_results_equal(
        history.versions(), run_sql_definition(awkward_data, "merge_product_versions")
    )


@pytest.mark.parametrize("days", [(FIRST, MIDDLE, LAST), (LAST, FIRST, MIDDLE, FIRST)])
def test_sales_merge_handles_sequential_late_and_replayed_extracts(
    spark, tmp_path, awkward_data, read, days
):
    sales = SalesTable(spark, str(tmp_path))
    extracts_df = read(schemas.SALES_DELTA)
    sales.load(read(schemas.SALES))
    initial_files = set(sales.read().inputFiles())
    with stopped_before_publishing(sales.log):
        sales.merge(extracts_df)
    for day in days:
        sales.merge(extract(extracts_df, day))

    assert_results_equal(
        sales.read(), run_sql_definition(awkward_data, "upsert_sales_orders")
    )
    assert initial_files < set(sales.read().inputFiles())
    null_key_rows = sorted_rows(extracts_df.filter(F.isnull("sls_ord_num")))
    assert null_key_rows and sorted_rows(sales.quarantine.read()) == null_key_rows


def test_monthly_totals_match_full_recompute_after_merges_and_reloads(
    spark, tmp_path, read
):
    sales = SalesTable(spark, str(tmp_path / "sales"))
    totals = MonthlyTotals(spark, str(tmp_path / "totals"))

    def refresh_matches_full_recompute():
        totals.refresh(sales)
        grouped = sales.read().groupBy(
            F.trunc("sls_order_dt", "month"), F.upper(F.rtrim("sls_prd_key"))
        )
        expected_df = grouped.agg(
            F.count("*"), F.coalesce(F.sum("sls_sales"), F.lit(0))
        )
        return sorted_rows(totals.read()) == sorted_rows(expected_df)

    sales.load(read(schemas.SALES))
    assert refresh_matches_full_recompute()
    sales.merge(extract(read(schemas.SALES_DELTA), FIRST))
    with stopped_before_publishing(totals.log):
        totals.refresh(sales)
    sales.merge(extract(read(schemas.SALES_DELTA), LAST))
    assert refresh_matches_full_recompute()
    assert refresh_matches_full_recompute()
    sales.load(read(schemas.SALES).filter(F.col("sls_quantity") == 1))
    assert refresh_matches_full_recompute()


def test_buffered_sales_persist_across_runs_and_are_released_once(
    spark, tmp_path, awkward_data, read
):
    buffer = LateDimensionBuffer(spark, str(tmp_path))
    buffer.hold(
        clean_sales(read(schemas.SALES)),
        read(schemas.CUSTOMERS),
        read(schemas.PRODUCTS),
    )
    customers_df = read(schemas.CUSTOMER_DELTA)
    products_df = read(schemas.PRODUCT_DELTA)
    with stopped_before_publishing(buffer.log):
        buffer.resolve(customers_df, products_df)
    for day in (FIRST, MIDDLE, MIDDLE, LAST):
        buffer.resolve(extract(customers_df, day), extract(products_df, day))

    expected = run_sql_definition(awkward_data, "resolve_late_dimensions")
    result_df = buffer.released().unionByName(
        buffer.waiting(), allowMissingColumns=True
    )
    assert_results_equal(result_df.select(*expected.schema.names), expected)
    assert (
        0
        < buffer.waiting().count()
        == expected["resolved_on"].null_count
        < expected.num_rows
    )
