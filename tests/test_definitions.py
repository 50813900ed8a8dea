"""Tests that every job with an exact result matches its SQL definition run in DuckDB."""

import pytest

from stratamart.definitions import list_definitions
from stratamart.jobs import discover_jobs
from stratamart.plans.warehouse import Warehouse
from stratamart.reports.customers import lifetime_summary
from stratamart.reports.sales import monthly_trend
from stratamart.schemas import FULL_LOAD_TIME
from stratamart.sources.parquet import make_folder_reader
from tests.support import assert_results_equal, run_sql_definition

JOBS = discover_jobs()
EXACT_JOBS = [name for name in JOBS if name in list_definitions()]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_definition(spark, mixed_data, name):
    expected = run_sql_definition(mixed_data, name)
    assert expected.num_rows > 0
    assert_results_equal(JOBS[name](spark, mixed_data), expected)


@pytest.mark.parametrize(
    "name",
    [
        "load_bronze",
        "publish_gold_views",
        "store_star_schema",
        "profile_bronze",
        "column_profile",
        "category_sales_rollup",
        "market_sales_cube",
        "refresh_monthly_sales",
        "stream_bronze_load",
        "customer_identity_groups",
    ],
)
def test_job_matches_sql_definition_on_empty_tables(spark, empty_data, name):
    assert_results_equal(
        JOBS[name](spark, empty_data), run_sql_definition(empty_data, name)
    )


def test_reports_match_sql_definitions_on_persisted_warehouse(spark, mixed_data):
    warehouse = Warehouse.scratch(spark)
    warehouse.load_silver(FULL_LOAD_TIME, bronze=make_folder_reader(spark, mixed_data))
    star = warehouse.star()
    assert_results_equal(
        monthly_trend(star), run_sql_definition(mixed_data, "monthly_sales_trend")
    )
    assert_results_equal(
        lifetime_summary(star), run_sql_definition(mixed_data, "customer_report")
    )
