"""Tests for the cleaning rules against hand-computed results. All names are fictional."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from stratamart import schemas
from stratamart.functions.dates import age_in_years, int_date
from stratamart.operators import cleansing
from stratamart.operators.rows import first_rows, filter_by_key
from stratamart.plans import cleaning
from tests.support import make_df, sorted_rows

JAN_1, JAN_3 = date(2024, 1, 1), date(2024, 1, 3)


def test_repairs_amount_and_price_from_raw_values(spark):
    cases = {
        (20, 2, 10): (20, 10),
        (None, 2, 10): (20, 10),
        (25, 2, 10): (20, 10),
        (-20, 2, 10): (20, 10),
        (25, 2, -10): (20, 12),
        (25, 2, None): (25, 12),
        (20, 2, 0): (0, 10),
        (None, 2, -10): (20, None),
        (-7, 2, None): (None, -3),
        (20, 0, None): (20, None),
        (20, 0, 10): (0, 10),
        (20, None, 10): (20, 10),
        (-20, -2, 10): (-20, 10),
        (1, 2**31 - 1, -(2**31)): ((2**31 - 1) * 2**31, 0),
        (-(2**31), -1, 0): (0, 2**31),
    }
    rows = [(repr(raw), "P", 1, 0, 0, 0, *raw) for raw in cases]
    cleaned_df = cleaning.clean_sales(make_df(spark, schemas.SALES, rows))
    expected = [(repr(raw), *repaired) for raw, repaired in cases.items()]
    assert sorted_rows(
        cleaned_df.select("sls_ord_num", "sls_sales", "sls_price")
    ) == sorted_rows(expected)


@pytest.mark.parametrize("year", [1000, 1900, 2000, 2023, 2024, 9999])
def test_int_date_parses_exactly_the_valid_calendar_dates(spark, year):
    candidates_df = spark.range(year * 10_000, (year + 1) * 10_000)
    first_day = date(year, 1, 1)
    last_day = date(year, 12, 31)
    days = [first_day + timedelta(n) for n in range((last_day - first_day).days + 1)]
    parsed_df = (
        candidates_df.select("id", int_date("id")).toDF("number", "day").dropna()
    )
    assert sorted_rows(parsed_df) == [(int(f"{day:%Y%m%d}"), day) for day in days]


def test_strict_date_parsing_raises_only_on_invalid_eight_digit_dates(spark):
    def parse_dates(*values):
        df = make_df(spark, "day int", [(value,) for value in values])
        return (
            cleansing.int_dates(df, ["day"], on_impossible="error").dropna().collect()
        )

    assert parse_dates(None, 0, 5489, 2011015, -2011010, 202401011, 20240101) == [
        (JAN_1,)
    ]
    with pytest.raises(PySparkException, match="day names no day: 20230230"):
        parse_dates(20230230)


def test_deduplication_keeps_latest_record_and_breaks_ties_by_smallest_raw_values(
    spark,
):
    records = [
        (1, "K", "Old", "A", "S", "F", JAN_1),
        (1, "K", " New ", "\tA ", "m ", " f", JAN_3),
        (1, "K", "Undated", "A", "S", "F", None),
        (2, "K", "Al", "B", "S", "M", None),
        (2, "K", " Zed", None, "Single", "Male", None),
        (None, "K", "Nobody", "C", "S", "M", JAN_3),
    ]
    assert sorted_rows(
        cleaning.clean_customers(make_df(spark, schemas.CUSTOMERS, records))
    ) == [
        (1, "K", "New", "\tA", "Married", "Female", JAN_3),
        (2, "K", "Zed", None, "n/a", "n/a", None),
    ]


def test_product_history_is_partitioned_by_full_raw_key(spark):
    versions = [
        (1, "AA-01-X", " n ", None, "M ", JAN_1, JAN_1),
        (2, "aa-01-x ", "n", -1, "t", JAN_3, None),
        (3, "AA-01-X", "n", 5, "?", JAN_3, JAN_1),
        (4, "BB-02-X", "n", 5, None, JAN_1, JAN_3),
        (5, "AB", "n", 5, "S", None, None),
        (6, None, "n", 5, "R", JAN_1, None),
    ]
    jan_2 = date(2024, 1, 2)
    assert sorted_rows(
        cleaning.clean_products(make_df(spark, schemas.PRODUCTS, versions))
    ) == [
        (1, "AA_01", "X", " n ", 0, "Mountain", JAN_1, jan_2),
        (2, "aa_01", "x ", "n", -1, "Touring", JAN_3, jan_2),
        (3, "AA_01", "X", "n", 5, "n/a", JAN_3, None),
        (4, "BB_02", "X", "n", 5, "n/a", JAN_1, None),
        (5, "AB", "", "n", 5, "Other Sales", None, None),
        (6, None, None, "n", 5, "Road", JAN_1, None),
    ]


def test_clean_demographics_strips_one_prefix_and_nulls_future_birthdates(spark):
    rows = [
        ("NASNAS1", JAN_1, " female "),
        ("nasK2", JAN_3, "m"),
        (" NASK3", date(1900, 1, 1), "M\t"),
        ("NAS", None, None),
    ]
    cleaned_df = cleaning.clean_demographics(
        make_df(spark, schemas.DEMOGRAPHICS, rows), JAN_1
    )
    assert sorted_rows(cleaned_df) == [
        ("", None, "n/a"),
        (" NASK3", date(1900, 1, 1), "n/a"),
        ("K2", None, "Male"),
        ("NAS1", JAN_1, "Female"),
    ]


def test_clean_locations_resolves_country_aliases_and_is_idempotent(spark):
    rows = [
        ("K-0-1", " de "),
        ("K–2", "usa"),
        ("K3", " "),
        ("K4", None),
        (None, " perú "),
    ]
    cleaned_df = cleaning.clean_locations(make_df(spark, schemas.LOCATIONS, rows))
    assert sorted_rows(cleaned_df) == [
        (None, "perú"),
        ("K01", "Germany"),
        ("K3", "n/a"),
        ("K4", "n/a"),
        ("K–2", "United States"),
    ]
    assert sorted_rows(cleaning.clean_locations(cleaned_df)) == sorted_rows(cleaned_df)


def test_uses_fallback_source_only_when_primary_is_missing(spark):
    cases = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        ("n/a", None, "n/a"),
    ]
    sources_df = make_df(spark, "crm string, erp string", [case[:2] for case in cases])
    assert sorted_rows(
        cleansing.coalesce_sources(sources_df, "crm", "erp", "chosen")
    ) == sorted_rows(cases)


def test_age_increments_on_birthday(spark):
    cases = [(date(2000, 2, 28), 23), (date(2000, 2, 29), 22), (date(2023, 2, 28), 0)]
    df = make_df(spark, "born date, age int", cases)
    assert (
        sorted_rows(df.select("born", age_in_years("born", date(2023, 2, 28)))) == cases
    )


def test_string_key_lookup_ignores_only_case_and_trailing_spaces(spark):
    keys_df = make_df(
        spark, "key string", [("ab",), ("AB  ",), (" ab",), ("ab\t",), (None,)]
    )
    assert sorted_rows(filter_by_key(keys_df, "key", "Ab ")) == [("AB  ",), ("ab",)]
    assert sorted_rows(first_rows(keys_df, 2, order=["key"])) == [(None,), (" ab",)]
