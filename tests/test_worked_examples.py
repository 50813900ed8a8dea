"""Tests for reports, audits and reconciliations, with hand-computed results on synthetic data."""

from datetime import date

import pytest

from stratamart import schemas
from stratamart.jobs import discover_jobs
from stratamart.matching.master import CustomerMaster
from stratamart.plans.star import StarSchema
from stratamart.sources.parquet import read_table
from tests.support import sorted_rows, write_tables

JAN_23 = date(2023, 1, 1)
JAN_24 = date(2024, 1, 1)
FIRST_ORDER = date(2023, 1, 10)
SECOND_ORDER = date(2024, 1, 5)
ANN_BORN = date(1990, 5, 6)
BO_BORN = date(1985, 1, 2)
US = "United States"

# Customer 2 has two locations, so it gets surrogate keys 2 and 3 and order O2 fans out to two fact
# rows. Ordered by start date, products P2, P1 and P3 get surrogate keys 1, 2 and 3. Order O3 has no
# valid order date and no matching customer or product.
TABLES = {
    schemas.CUSTOMERS: [
        (1, "K1", "Ann", "Roe", "S", "F", JAN_24),
        (1, "K1", "An", "Roe", "M", "F", JAN_23),
        (2, "K2", "Bo", "Poe", "M", None, JAN_24),
        (2, "K2", "Bo", "Poe", "M", None, JAN_24),
        (3, "K3", "Cy", "Doe", "S", "M", None),
        (None, "K9", "No", "Id", None, None, None),
    ],
    schemas.DEMOGRAPHICS: [
        ("NASK1", ANN_BORN, "Male"),
        ("k2 ", BO_BORN, "F"),
        ("K8", None, None),
    ],
    schemas.LOCATIONS: [("K-1", "DE"), ("K-2", "US"), ("K-2", "France")],
    schemas.PRODUCTS: [
        (1, "AA-01-P1", "Tent", 4, "M", JAN_23, None),
        (2, "AA-01-P1", "Tent II", 6, "M", JAN_24, None),
        (3, "BB-02-P2", "Lamp", None, "R", date(2022, 1, 1), None),
        (4, "AA-01-P3", "Tarp", 1, "M", date(2024, 6, 1), None),
    ],
    schemas.CATEGORIES: [
        ("AA_01", "Shelter", "Tents", "Yes"),
        ("CC_03", "Boats", "Kayaks", "No"),
    ],
    schemas.SALES: [
        ("O1", "P1", 1, 20230110, 20230112, 20230115, 20, 2, 10),
        ("o1 ", "p1", 1, 20230110, 20230118, 20230115, None, 1, 10),
        ("O2", "P2", 2, 20240105, 20240104, 20240230, 15, 3, None),
        ("O3", "P9", 7, 123, 0, 20240301, 8, 1, -8),
    ],
    # The daily extracts drop the second line of O1, resend O2 unchanged, and rename customer 3.
    schemas.SALES_DELTA: [
        ("O1", "P1", 1, 20230110, 20230112, 20230115, 20, 2, 10, date(2025, 1, 2)),
        ("O2", "P2", 2, 20240105, 20240104, 20240230, 15, 3, None, date(2025, 1, 2)),
    ],
    schemas.CUSTOMER_DELTA: [
        (3, "K3", "Cy", "Roe", "S", "M", JAN_24, date(2025, 1, 2))
    ],
}

EXPECTED = {
    "monthly_sales_trend": [(JAN_23, 1, 1, 30, 30, None), (JAN_24, 1, 2, 30, 60, 30)],
    "category_sales_rollup": [
        ("subcategory", "Shelter", "Tents", 2, 3, 30, 30 / 68),
        ("subcategory", None, None, 3, 7, 38, 38 / 68),
        ("category", "Shelter", None, 2, 3, 30, 30 / 68),
        ("category", None, None, 3, 7, 38, 38 / 68),
        ("total", None, None, 5, 10, 68, 1.0),
    ],
    "delivery_performance": [
        ("Germany", JAN_23, 2, 2, 1, 5.0, 2),
        ("France", JAN_24, 1, 0, 0, None, None),
        (US, JAN_24, 1, 0, 0, None, None),
    ],
    "customer_report": [
        (1, 1, "Germany", 1, 1, 30, FIRST_ORDER, FIRST_ORDER),
        (2, 2, "France", 1, 1, 15, SECOND_ORDER, SECOND_ORDER),
        (3, 2, US, 1, 1, 15, SECOND_ORDER, SECOND_ORDER),
        (4, 3, None, 0, 0, 0, None, None),
    ],
    "cohort_retention": [(JAN_23, 0, 1, 1, 30), (JAN_24, 0, 2, 2, 30)],
    "sales_by_demographics": [
        ("Female", "Single", 30, 1, 1, 30),
        ("Female", "Married", 30, 2, 2, 30),
        ("Male", "Single", None, 1, 0, 0),
    ],
    "product_report": [
        (1, "P2", None, 2, 6, 30, 1, 0.5),
        (2, "P1", "Shelter", 1, 3, 30, 2, 1.0),
        (3, "P3", "Shelter", 0, 0, 0, 3, 1.0),
    ],
    "top_products_by_country": [
        ("Germany", 1, 2, "P1", "Tent II", 30),
        ("France", 1, 1, "P2", "Lamp", 15),
        (US, 1, 1, "P2", "Lamp", 15),
    ],
    "sales_at_historic_cost": [
        ("O1", "P1", FIRST_ORDER, 2, 20, 1, 4, 12),
        ("o1 ", "p1", FIRST_ORDER, 1, 10, 1, 4, 6),
        ("O2", "P2", SECOND_ORDER, 3, 15, 3, 0, 15),
        ("O3", "P9", None, 1, 8, None, None, None),
    ],
    "daily_order_backlog": [
        *[(date(2023, 1, day), "Shelter", 2, 30, 0) for day in (10, 11)],
        *[(date(2023, 1, day), "Shelter", 1, 10, 0) for day in (12, 13, 14, 15)],
        *[(date(2023, 1, day), "Shelter", 1, 10, 1) for day in (16, 17)],
    ],
    "dropped_customer_records": [
        (1, "K1", "An", "Roe", "M", "F", JAN_23, "older", JAN_24),
        (2, "K2", "Bo", "Poe", "M", None, JAN_24, "tie", JAN_24),
        (None, "K9", "No", "Id", None, None, None, "null_id", None),
    ],
    "sales_repair_audit": [
        ("o1 ", "p1", 1, None, 10, 10, 10, True, True),
        ("O2", "P2", 3, 15, None, 15, 5, True, True),
        ("O3", "P9", 1, 8, -8, 8, 8, True, True),
    ],
    "sales_date_violations": [
        ("O2", "P2", "sls_ship_dt", 20240104, "before_order"),
        ("O2", "P2", "sls_due_dt", 20240230, "impossible"),
        ("O3", "P9", "sls_order_dt", 123, "malformed"),
        ("O3", "P9", "sls_ship_dt", 0, "missing"),
    ],
    "repeated_sales_lines": [("O1", "P1", 2, 2)],
    "orphan_sales_keys": [("customer", "7", 1, 8, None), ("product", "P9", 1, 8, None)],
    "category_mismatches": [("BB_02", "unknown", 1, 0), ("CC_03", "unused", 0, 1)],
    "customer_source_coverage": [("K2", 1, 1, 2), ("K3", 1, 0, 0), ("K8", 0, 1, 0)],
    "gender_source_conflicts": [
        ("Female", "Male", "Female", True, 1),
        ("n/a", "Female", "Female", False, 1),
        ("Male", None, "Male", False, 1),
    ],
    "dimension_fanout": [("customer", "2", 2, 1, 1, 15)],
    "layer_reconciliation": [
        (JAN_23, 2, 20, 2, 30, 2, 30, 0),
        (JAN_24, 1, 15, 1, 15, 2, 30, 0),
        (None, 1, 8, 1, 8, 1, 8, 1),
    ],
    "customer_master": [
        (1, 1, "Ann", "Roe", "Germany", "Single", "Female", ANN_BORN, 2, 30),
        (2, 1, "Bo", "Poe", "France", "Married", "Female", BO_BORN, 1, 15),
        (3, 1, "Cy", "Doe", None, "Single", "Male", None, 0, 0),
    ],
    "load_change_feed": [("customer", "3", 1, 1, 1, 1), ("order", "O1", 2, 1, 0, 1)],
}

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def business(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("business"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, business, name):
    assert sorted_rows(JOBS[name](spark, business)) == sorted_rows(EXPECTED[name])


def test_cube_rollups_count_distinct_orders(spark, business):
    cube_df = JOBS["market_sales_cube"](spark, business).filter(
        "rolled_up IN (0, 5, 7)"
    )
    assert sorted_rows(cube_df) == [
        (0, None, None, None, 1, 1, 8),
        (0, "France", "Road", 2024, 1, 1, 15),
        (0, "Germany", "Mountain", 2023, 2, 1, 30),
        (0, US, "Road", 2024, 1, 1, 15),
        (5, None, None, None, 1, 1, 8),
        (5, None, "Mountain", None, 2, 1, 30),
        (5, None, "Road", None, 2, 1, 30),
        (7, None, None, None, 5, 3, 68),
    ]


def test_discovers_customer_id_as_join_key_between_sales_and_customers(spark, business):
    join_key_candidates = sorted_rows(JOBS["discover_join_keys"](spark, business))
    sales_column = (schemas.SALES, "sls_cust_id")
    customer_column = (schemas.CUSTOMERS, "cst_id")
    assert (*sales_column, *customer_column, 3, 3, 2, 3, True) in join_key_candidates
    assert (*customer_column, *sales_column, 3, 3, 2, 2, False) in join_key_candidates


def test_frequent_product_pair_has_expected_counts_and_lift(spark, tmp_path):
    baskets = {"O1": "AB", "O2": "aBB", "O3": "ABC", "O4": "AC", "O5": "C", None: "BC"}
    order_lines = [
        (order, item, *[None] * 7) for order, items in baskets.items() for item in items
    ]
    pairs_df = JOBS["products_bought_together"](
        spark, write_tables(tmp_path, {schemas.SALES: order_lines})
    )
    assert sorted_rows(pairs_df) == [("A", "B", 3, 4, 3, 3 * 5 / (4 * 3))]


def test_customer_master_merges_transitively_by_number_and_fuzzy_name(spark, tmp_path):
    rows_by_table = {
        schemas.CUSTOMERS: [
            (1, "K1", "Old", "Name", "M", None, JAN_23),
            (2, "K1", "Ann", "Roe", None, None, None),
            (3, "K3", "Anne", "Roe", None, "F", JAN_24),
            (4, "K4", "Anne", "Roe", None, None, JAN_24),
        ],
        schemas.DEMOGRAPHICS: [("K1", ANN_BORN, None), ("K3", ANN_BORN, None)],
        schemas.SALES: [
            ("O", "P", customer_id, 0, 0, 0, 5, 1, 5) for customer_id in (1, 2, 3, 3)
        ],
    }
    data_dir = write_tables(tmp_path / "tables", rows_by_table)
    master = CustomerMaster(spark, str(tmp_path / "master"))
    customers_df = read_table(spark, data_dir, schemas.CUSTOMERS)
    master.build(customers_df, StarSchema.over_folder(spark, data_dir), max_edits=2)
    assert sorted_rows(master.id_map()) == [(1, 1), (2, 1), (3, 1), (4, 4)]
    assert sorted_rows(master.records()) == [
        (1, 3, "Anne", "Roe", None, "Married", "Female", ANN_BORN, 4, 20),
        (4, 1, "Anne", "Roe", None, None, None, None, 0, 0),
    ]
