"""Test that models beat simple baselines on held-out data and handle edge cases and empty tables."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from stratamart import schemas
from stratamart.definitions import build_definition_sql
from stratamart.learning import queries, recommendations
from stratamart.sources.parquet import table_path
from tests.support import run_sql_definition, sorted_rows, run_sql, write_tables

KNOWN_SALES_SQL = f"""
    SELECT sls_cust_id, upper(rtrim(sls_prd_key, ' ')) AS product, sls_order_dt, sls_sales
    FROM ({build_definition_sql("silver_sales")})
    WHERE sls_order_dt < DATE '2025-01-01' AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info)
"""


@pytest.fixture(scope="module")
def past_data(medium_data, tmp_path_factory) -> str:
    """Copy the source tables, excluding sales on or after the backtest start date."""
    data_dir = str(tmp_path_factory.mktemp("past"))
    for table in schemas.SOURCES:
        where_clause = "WHERE sls_order_dt < 20240701" if table == schemas.SALES else ""
        pq.write_table(
            run_sql(medium_data, f"FROM {table} {where_clause}"),
            table_path(data_dir, table),
        )
    return data_dir


def make_sales_row(
    order_number,
    product_number,
    order_date=20240102,
    shipped=20240105,
    quantity=1,
    price=100,
):
    return (
        order_number,
        product_number,
        1,
        order_date,
        shipped,
        0,
        quantity * price,
        quantity,
        price,
    )


def product(number, cost=50, name="Tent", category="AA-01"):
    return 1, f"{category}-{number}", name, cost, "M", date(2020, 1, 1), None


def test_cost_estimates_beat_category_medians(spark, medium_data):
    costs = queries.impute_product_cost(spark, medium_data).toPandas()
    assert len(costs) == run_sql(medium_data, "FROM crm_prd_info").num_rows
    known_costs = costs[~costs.needs_cost]
    category = known_costs.prd_key.str[:5].str.upper()
    median = known_costs.groupby(category, dropna=False).prd_cost.transform("median")
    error = np.log(known_costs.estimated_cost / known_costs.prd_cost).abs().mean()
    assert error <= 0.75 * np.log(median / known_costs.prd_cost).abs().mean()


def test_product_cost_does_not_leak_into_its_own_estimate(spark, tmp_path):
    def estimate_cost(own_cost):
        versions = [product(n, 40 + n) for n in range(30)]
        versions += [
            product("x", own_cost),
            product("X ", own_cost),
            product("X", None),
        ]
        data_dir = write_tables(tmp_path / str(own_cost), {schemas.PRODUCTS: versions})
        costs = queries.impute_product_cost(spark, data_dir).where("needs_cost")
        return costs.first().estimated_cost

    assert estimate_cost(1) == pytest.approx(estimate_cost(1_000_000))


def test_category_suggestions_meet_accuracy_threshold(spark, medium_data):
    suggestions = queries.suggest_product_category(spark, medium_data).toPandas()
    assert len(suggestions) == run_sql_definition(medium_data, "current_rows").num_rows
    labelled = suggestions[suggestions.labelled]
    assert (labelled.suggested_id == labelled.cat_id.str.upper()).mean() >= 0.75


def test_product_models_learn_thousands_of_predictive_tokens(spark, tmp_path):
    versions = [
        product(
            f"{token_id}-{n}",
            10 * 2 ** (token_id % 7),
            f"word{token_id}",
            f"AA-0{token_id % 5}",
        )
        for token_id in range(6_000)
        for n in range(5)
    ]
    categories = [(f"AA_0{n}", "A", "A", "No") for n in range(5)]
    data_dir = write_tables(
        tmp_path, {schemas.PRODUCTS: versions, schemas.CATEGORIES: categories}
    )
    suggestions = queries.suggest_product_category(spark, data_dir).toPandas()
    assert (suggestions.suggested_id == suggestions.cat_id).mean() > 0.99
    costs = queries.impute_product_cost(spark, data_dir).toPandas()
    assert np.log(costs.estimated_cost / costs.prd_cost).abs().mean() < 0.1


def test_category_is_not_suggested_for_its_only_product(spark, tmp_path):
    versions = [product(n) for n in range(30)] + [
        product("X", name="Kayak", category="BB-02")
    ]
    categories = [("AA_01", "A", "A", "No"), ("BB_02", "B", "B", "No")]
    data_dir = write_tables(
        tmp_path, {schemas.PRODUCTS: versions, schemas.CATEGORIES: categories}
    )
    suggestions = queries.suggest_product_category(spark, data_dir)
    assert sorted_rows(suggestions.select("suggested_id")) == [("AA_01",)] * 31


def test_product_models_return_valid_predictions_for_edge_cases(spark, awkward_data):
    costs = queries.impute_product_cost(spark, awkward_data).toPandas()
    assert costs.estimated_cost.between(1, 2**31).all()
    assert (costs.needs_cost == ~(costs.prd_cost > 0)).all()
    suggestions = queries.suggest_product_category(spark, awkward_data).toPandas()
    assert set(suggestions.suggested_id) <= {"AA_01", "BB_02", "CC"}
    assert suggestions.confidence.between(0, 1).all()


def test_segments_explain_most_of_the_variance(spark, medium_data):
    customers = queries.customer_segments(spark, medium_data).toPandas()
    features = np.log1p(
        customers[["recency_days", "order_days", "sales_amount"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.35 * (features**2).sum().sum()


def test_customer_models_handle_few_distinct_feature_vectors(spark, tmp_path):
    customer_ids = range(12)
    last_order_dates = {
        customer_id: 20230105 if customer_id % 2 else 20240305
        for customer_id in customer_ids
    }
    tables = {
        schemas.CUSTOMERS: [(customer_id, *[None] * 6) for customer_id in customer_ids],
        schemas.SALES: [
            ("O", "P", customer_id, order_date, 0, 0, 1, 1, 1)
            for customer_id in customer_ids
            for order_date in (20230105, last_order_dates[customer_id])
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    segments = sorted_rows(queries.customer_segments(spark, data_dir))
    assert len({(row[0] % 2, row[-1]) for row in segments}) == 2
    probabilities = [
        row[2] for row in sorted_rows(queries.predict_repeat_purchase(spark, data_dir))
    ]
    assert probabilities == pytest.approx([0.5] * 12, abs=0.01)


def test_rfm_features_and_labels_match_sql_on_edge_cases(spark, awkward_data):
    features_sql = f"""
        SELECT sls_cust_id, DATE '2025-01-01' - max(sls_order_dt), count(DISTINCT sls_order_dt),
            coalesce(sum(sls_sales), 0)::BIGINT
        FROM ({KNOWN_SALES_SQL}) GROUP BY ALL
    """
    segments = queries.customer_segments(spark, awkward_data)
    assert sorted_rows(segments.drop("segment")) == sorted_rows(
        run_sql(awkward_data, features_sql)
    )

    labels_sql = f"""
        SELECT sls_cust_id, max(sls_order_dt) >= DATE '2024-07-01'
        FROM ({KNOWN_SALES_SQL}) GROUP BY ALL HAVING min(sls_order_dt) < DATE '2024-07-01'
    """
    predictions = sorted_rows(queries.predict_repeat_purchase(spark, awkward_data))
    assert [row[:2] for row in predictions] == sorted_rows(
        run_sql(awkward_data, labels_sql)
    )
    assert all(0 <= row[2] <= 1 for row in predictions)


def test_repeat_purchase_model_beats_baseline_without_leakage(
    spark, medium_data, past_data
):
    def predict(data_dir):
        return (
            queries.predict_repeat_purchase(spark, data_dir)
            .orderBy("customer_id")
            .toPandas()
        )

    predictions = predict(medium_data)
    labels = predictions.bought_again.astype(float)
    num_positive = predictions.bought_again.sum()
    rank_sum = predictions.probability.rank()[predictions.bought_again].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * (len(predictions) - num_positive)
    )
    assert auc >= 0.8
    assert ((predictions.probability - labels) ** 2).mean() <= 0.8 * labels.var(ddof=0)
    assert list(predict(past_data).probability) == pytest.approx(
        list(predictions.probability)
    )


def test_stable_seasonal_demand_is_forecast_exactly(spark, tmp_path):
    days = [
        year * 10_000 + month * 100 + 1
        for year in (2021, 2022, 2023)
        for month in (7, 8, 12)
    ]
    tables = {
        schemas.SALES: [
            make_sales_row("O", "P", day, quantity=day // 100 % 100) for day in days
        ]
        + [
            make_sales_row("O", "P", 20240805, quantity=3),
            make_sales_row("O", "NEW", 20240805),
        ]
        + [
            make_sales_row("O", "P", 0),
            make_sales_row("O", "P", 20230901, quantity=-4),
            make_sales_row("O", None),
        ],
        schemas.PRODUCTS: [product("P"), product("NEW", category="BB-02")],
        schemas.CATEGORIES: [("AA_01", "Old", "A", "No"), ("BB_02", "New", "B", "No")],
    }
    forecast = queries.forecast_category_demand(spark, write_tables(tmp_path, tables))
    assert sorted_rows(forecast) == [
        ("Old", date(2024, month, 1), 3 if month == 8 else 0, pytest.approx(units))
        for month, units in zip(range(7, 13), (7, 8, 0, 0, 0, 12))
    ]


def test_forecast_uses_old_sales_but_is_robust_to_outlier_date(spark, tmp_path):
    def get_july_forecast(name, old_sales):
        months = [20180101 + n // 12 * 10_000 + n % 12 * 100 for n in range(7 * 12)]
        tables = {
            schemas.SALES: [make_sales_row("O", "P", day) for day in months] * 50
            + old_sales,
            schemas.PRODUCTS: [product("P")],
            schemas.CATEGORIES: [("AA_01", "Old", "A", "No")],
        }
        forecast = queries.forecast_category_demand(
            spark, write_tables(tmp_path / name, tables)
        )
        return sorted_rows(forecast)[0][3]

    assert get_july_forecast(
        "stray", [make_sales_row("O", "P", 19000101)]
    ) == pytest.approx(50, rel=0.001)
    assert get_july_forecast("old", [make_sales_row("O", "P", 20170701)] * 500) > 55


def test_forecast_beats_prior_year_average_without_leakage(
    spark, medium_data, past_data
):
    prior_year_sql = f"""
        SELECT category, sum(sls_quantity) / 12
        FROM ({build_definition_sql("silver_sales")})
        JOIN ({build_definition_sql("dim_products")})
            ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
        WHERE sls_quantity > 0 AND sls_order_dt BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
        GROUP BY category
    """
    baseline = dict(sorted_rows(run_sql(medium_data, prior_year_sql)))
    forecasts = sorted_rows(queries.forecast_category_demand(spark, medium_data))
    error = sum(abs(forecast - actual) for _, _, actual, forecast in forecasts)
    assert error <= 0.6 * sum(
        abs(baseline[category] - actual) for category, _, actual, _ in forecasts
    )
    train_only_forecasts = sorted_rows(
        queries.forecast_category_demand(spark, past_data)
    )
    assert [row[3] for row in train_only_forecasts] == pytest.approx(
        [row[3] for row in forecasts]
    )


def purchases(data_dir):
    """Return each customer's products bought before the backtest and those bought only during it."""
    sql = f"""
        SELECT sls_cust_id, product, min(sls_order_dt) < DATE '2024-07-01'
        FROM ({KNOWN_SALES_SQL})
        WHERE product IN (SELECT upper(rtrim(prd_key[7:], ' ')) FROM crm_prd_info)
        GROUP BY ALL
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer_id, product_number, is_before_cutoff in sorted_rows(
        run_sql(data_dir, sql)
    ):
        (history if is_before_cutoff else holdout)[customer_id].add(product_number)
    return history, holdout


def suggestions_by_customer(spark, data_dir):
    suggestions = defaultdict(list)
    for customer_id, rank, product_number in sorted_rows(
        queries.recommend_products(spark, data_dir)
    ):
        suggestions[customer_id].append(product_number)
        assert rank == len(suggestions[customer_id])
    return suggestions


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, awkward_data):
    history, _ = purchases(awkward_data)
    sold_products = set().union(*history.values())
    suggestions = suggestions_by_customer(spark, awkward_data)
    assert set(suggestions) <= set(history)
    for customer_id, purchased in history.items():
        recommended = suggestions[customer_id]
        candidates = sold_products - purchased
        assert set(recommended) <= candidates
        assert len(set(recommended)) == len(recommended) == min(10, len(candidates))


def test_candidate_pruning_matches_full_catalogue_scoring(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_SLICE", 4)
    random = Random(5)
    category_by_product = {f"P{n}": f"AA-0{n % 4}" for n in range(60)}
    weights = [1 / rank for rank in range(1, 61)]
    purchases_by_customer = {
        customer_id: Counter(
            random.choices(list(category_by_product), weights, k=num_lines)
        )
        for customer_id, num_lines in enumerate([900, *range(1, 30)])
    }
    tables = {
        schemas.CUSTOMERS: [
            (customer_id, *[None] * 6) for customer_id in purchases_by_customer
        ],
        schemas.PRODUCTS: [
            product(product_number, category=code)
            for product_number, code in category_by_product.items()
        ],
        schemas.SALES: [
            ("O", product_number, customer_id, 20230105, 0, 0, 1, 1, 1)
            for customer_id, line_counts in purchases_by_customer.items()
            for product_number in [*line_counts.elements(), None, "UNLISTED"]
        ],
    }
    suggestions = suggestions_by_customer(spark, write_tables(tmp_path, tables))

    buyer_counts = Counter(
        product_number
        for line_counts in purchases_by_customer.values()
        for product_number in line_counts
    )
    category_buyer_counts = Counter(
        map(category_by_product.get, buyer_counts.elements())
    )
    for customer_id, line_counts in purchases_by_customer.items():
        category_line_counts = Counter(
            map(category_by_product.get, line_counts.elements())
        )
        count, top_category = max(
            (count, code) for code, count in category_line_counts.items()
        )
        affinity = {top_category: count / category_buyer_counts[top_category]}
        prior = recommendations.PRIOR_LINES / buyer_counts.total()
        scored = [
            (
                -(affinity.get(category_by_product[product_number], 0) + prior)
                * buyer_counts[product_number],
                product_number,
            )
            for product_number in buyer_counts.keys() - line_counts.keys()
        ]
        assert suggestions[customer_id] == [
            product_number for _, product_number in sorted(scored)[:10]
        ]


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, medium_data, past_data
):
    history, holdout = purchases(medium_data)
    buyer_counts = Counter(item for purchased in history.values() for item in purchased)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    suggestions = suggestions_by_customer(spark, medium_data)

    def count_hits(recommend):
        return sum(
            bool(holdout[customer_id] & set(recommend(customer_id)))
            for customer_id in history
        )

    def recommend_best_sellers(customer_id):
        purchased = history[customer_id]
        return [
            item
            for item in best_sellers[: len(purchased) + 10]
            if item not in purchased
        ][:10]

    assert count_hits(suggestions.__getitem__) > 1.1 * count_hits(
        recommend_best_sellers
    )
    assert suggestions_by_customer(spark, past_data) == suggestions


def test_flags_only_injected_anomalies(spark, tmp_path):
    normal_rows = [
        make_sales_row(
            "fine",
            f"P{n % 3}",
            shipped=20240103 + n % 7,
            quantity=1 + n % 2,
            price=90 + n % 20,
        )
        for n in range(120)
    ]
    edge_case_rows = [
        make_sales_row("fine", None),
        make_sales_row("fine", "P0", 0, 0, 0, 0),
        make_sales_row("fine", "UNLISTED"),
    ]
    injected_rows = [
        make_sales_row("dear", "p0 ", price=10_000),
        make_sales_row("bulk", "P1", quantity=40),
        make_sales_row("slow", "P2", shipped=20240401),
        make_sales_row("early", "P2", shipped=20231225),
        make_sales_row("dear and rare", "RARE", price=10_000),
        make_sales_row("fine", "LUXURY", price=10_000),
        make_sales_row("without a cost", "UNCOSTED", price=10_000_000),
        make_sales_row("without a listing", "STRANGE", price=10_000_000),
        make_sales_row("without a product", None, price=10_000_000),
    ]
    tables = {
        schemas.SALES: normal_rows + edge_case_rows + injected_rows,
        schemas.PRODUCTS: [
            *map(product, ["P0", "P1", "P2", "RARE"]),
            product("LUXURY", 5_000),
        ]
        + [product(f"Q{n}") for n in range(12)]
        + [product("UNCOSTED", None, category="BB-02")]
        + [product(f"R{n}", category="CC-03") for n in range(30)],
    }
    tables[schemas.SALES] += [make_sales_row("fine", f"Q{n}") for n in range(12)]
    tables[schemas.SALES] += [make_sales_row("fine", f"R{n}") for n in range(30)]
    anomalies = queries.unusual_sales_lines(spark, write_tables(tmp_path, tables))
    assert sorted_rows(anomalies.select("order_number", "reason")) == [
        ("bulk", "quantity"),
        ("dear", "price"),
        ("dear and rare", "price"),
        ("early", "shipping_days"),
        ("slow", "shipping_days"),
        ("without a cost", "price"),
        ("without a listing", "price"),
        ("without a product", "price"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        queries.impute_product_cost,
        queries.suggest_product_category,
        queries.customer_segments,
        queries.predict_repeat_purchase,
        queries.forecast_category_demand,
        queries.recommend_products,
        queries.unusual_sales_lines,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert sorted_rows(job(spark, empty_data)) == []
