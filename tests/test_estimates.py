"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from stratamart.definitions import build_definition_sql
from stratamart.quality.queries import approx_column_cardinality, approx_hot_keys
from stratamart.reports.queries import approx_active_customers, approx_amount_quantiles
from tests.support import run_sql_definition, sorted_rows, run_sql, write_tables


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_close(estimated, exact):
    row_pairs = zip(sorted_rows(estimated), sorted_rows(exact), strict=True)
    for (*key, estimate), (*exact_key, count) in row_pairs:
        assert key == exact_key
        assert abs(estimate - count) <= max(2, 0.05 * count)


def test_column_cardinalities(spark, data_dir):
    profile = sorted_rows(run_sql_definition(data_dir, "column_profile"))
    exact = [(*row[:2], row[2] - row[3], row[4]) for row in profile]
    assert_counts_close(approx_column_cardinality(spark, data_dir), exact)


def test_hot_keys(spark, data_dir):
    row_count = run_sql(data_dir, "FROM crm_sales_details").num_rows
    exact = {
        tuple(key): count
        for *key, count in sorted_rows(run_sql_definition(data_dir, "sales_key_counts"))
    }
    estimated = {
        tuple(key): count
        for *key, count in sorted_rows(approx_hot_keys(spark, data_dir))
    }
    assert {key for key, count in exact.items() if count >= 0.005 * row_count} <= set(
        estimated
    )
    for key, estimate in estimated.items():
        assert exact[key] >= 0.004 * row_count
        assert abs(estimate - exact[key]) <= 0.0005 * row_count


def test_active_customers(spark, data_dir):
    exact_sql = f"""
        SELECT grain, period_start, count(*), count(DISTINCT sls_cust_id)
        FROM (
            SELECT sls_cust_id, unnest(['day', 'month', 'year', 'all']) AS grain,
                unnest([sls_order_dt, date_trunc('month', sls_order_dt),
                    date_trunc('year', sls_order_dt), NULL])::DATE AS period_start
            FROM ({build_definition_sql("silver_sales")})
            WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
        )
        GROUP BY ALL
    """
    assert_counts_close(
        approx_active_customers(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_amount_quantiles(spark, data_dir):
    sorted_amounts_sql = f"""
        SELECT category, year(sls_order_dt), count(*), list(sls_sales ORDER BY sls_sales)
        FROM ({build_definition_sql("silver_sales")})
        LEFT JOIN ({build_definition_sql("dim_products")})
            ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
        WHERE sls_sales IS NOT NULL
        GROUP BY ALL
    """
    estimated = sorted_rows(approx_amount_quantiles(spark, data_dir))
    exact = sorted_rows(run_sql(data_dir, sorted_amounts_sql))
    for row, (*key, amounts) in zip(estimated, exact, strict=True):
        assert list(row[:3]) == key
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.002) * len(amounts)
            assert bisect_right(amounts, estimate) >= (quantile - 0.002) * len(amounts)


def test_amount_quantiles_beyond_double_precision(spark, tmp_path):
    int_max = 2**31 - 1
    cases = [(20240101, (n % 3 - 1) * int_max, int_max - n) for n in range(200)]
    cases.append((20230101, int_max, int_max))
    rows = [
        ("O", "P", 1, order_date, 0, 0, None, quantity, price)
        for order_date, quantity, price in cases
    ]
    test_amount_quantiles(spark, write_tables(tmp_path, {"crm_sales_details": rows}))
