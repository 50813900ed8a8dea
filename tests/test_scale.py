"""Test that query plans scale to large and skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart import schemas
from stratamart.matching.identity import duplicates_by_birth_date, resolve_identities
from stratamart.operators import components, joins
from stratamart.operators.dedupe import duplicates_per_key, rows_with_max_per_key
from stratamart.operators.history import add_end_dates, join_as_of
from stratamart.operators.joins import (
    Lookup,
    enrich,
    flag_key_exists,
    with_group_aggregates,
)
from stratamart.operators.numbering import add_surrogate_key
from stratamart.plans.cleaning import read_cleaned
from stratamart.plans.queries import build_warehouse
from stratamart.plans.star import StarSchema
from stratamart.quality.queries import layer_reconciliation, lookup_by_key
from stratamart.reports.queries import (
    customer_report,
    monthly_sales_trend,
    sales_by_demographics,
)
from stratamart.session import materialize
from tests.support import get_physical_plan, settings

ROWS = 90_000

# Lower Spark's size thresholds so the small test data is planned like a large table.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def min_day_per_key(df: DataFrame) -> DataFrame:
    return df.groupBy(F.col("key").alias("id")).agg(F.min("day").alias("since"))


OPERATORS = {
    "lookup": lambda df: enrich(
        df, Lookup(min_day_per_key(df), "key", "id", ["since"])
    ),
    "crowded lookup": lambda df: enrich(
        min_day_per_key(df), Lookup(df, "id", "key", ["noise"], salt="noise")
    ),
    "flag": lambda df: flag_key_exists(df, "key", df, "key", "known"),
    "group values": lambda df: with_group_aggregates(
        df, ["key"], F.count("*").alias("rows")
    ),
    "rows at maximum": lambda df: rows_with_max_per_key(df, ["key"], "day"),
    "as of": lambda df: join_as_of(
        df,
        "key",
        "day",
        min_day_per_key(df).withColumn("value", F.col("id")),
        "id",
        "since",
    ),
    "validity": lambda df: add_end_dates(df.drop("noise"), ["key"], "day", "end", []),
    "discarded": lambda df: duplicates_per_key(df.drop("noise"), ["key"], ["day"]),
    "numbering": lambda df: add_surrogate_key(df, ["key"], "number"),
    "numbering of copies": lambda df: add_surrogate_key(
        df.drop("noise"), ["key"], "number"
    ),
}


def largest_task_share(spark, operator) -> float:
    """Return the largest task's fraction of output rows when one key has a third of the input."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000)
    skewed_df = spark.range(0, ROWS, 1, 32).select(
        key.alias("key"),
        F.date_add(F.lit(date(2024, 1, 1)), (key % 7).cast("int")).alias("day"),
        F.md5(F.col("id").cast("string")).alias("noise"),
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        result = (
            operator(skewed_df).withColumn("task", F.spark_partition_id()).toPandas()
        )
    assert len(result) > 0.9 * ROWS
    return result.task.value_counts(normalize=True).max()


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_distributed_across_tasks(spark, name):
    assert largest_task_share(spark, OPERATORS[name]) < 1 / 5


def test_naive_join_to_aggregate_leaves_hot_key_in_one_task(spark):
    def naive_join(df):
        return df.join(min_day_per_key(df), F.col("key") == F.col("id"), "left")

    assert largest_task_share(spark, naive_join) > 1 / 3


@pytest.mark.parametrize(
    "table",
    [schemas.SALES, schemas.DEMOGRAPHICS, schemas.LOCATIONS, schemas.CATEGORIES],
)
def test_row_level_cleaning_does_not_shuffle(spark, small_data, table):
    assert "Exchange" not in get_physical_plan(read_cleaned(spark, small_data, table))


def test_customers_are_partially_deduplicated_before_single_shuffle(spark, small_data):
    plan = get_physical_plan(read_cleaned(spark, small_data, schemas.CUSTOMERS))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_fact_plan_has_no_python_udf_cross_join_forced_broadcast_or_global_window(
    spark, small_data
):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_physical_plan(StarSchema.over_folder(spark, small_data).fact_sales)
    assert not re.search("Python|Cartesian|Broadcast", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_range_boundaries_are_not_copied_into_every_row(spark):
    assert "_cuts" not in get_physical_plan(
        add_surrogate_key(spark.range(10), ["id"], "number")
    )


def test_lookup_predicate_is_pushed_down_to_scan(spark, small_data):
    assert "EqualTo(cst_id,7)" in get_physical_plan(lookup_by_key(spark, small_data, 7))


def test_report_prunes_unused_sales_columns(spark, small_data):
    plan = get_physical_plan(sales_by_demographics(spark, small_data))
    columns_read = re.findall(r"(sls_\w+):", plan)
    assert columns_read == [
        "sls_prd_key",
        "sls_cust_id",
        "sls_sales",
        "sls_quantity",
        "sls_price",
    ]


def test_pair_generation_for_common_names_is_distributed_across_tasks(spark):
    customers_df = spark.range(3_000).selectExpr(
        "id AS cst_id",
        "string(id) AS cst_key",
        "if(id < 2500, 'Ann', 'Anne') AS cst_firstname",
        "'Roe' AS cst_lastname",
    )
    birth_dates_df = customers_df.selectExpr(
        "cst_key AS cid", "DATE '1900-01-01' AS bdate"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        pairs_df = duplicates_by_birth_date(customers_df, birth_dates_df, max_edits=2)
        pairs_per_task = [
            row[1] for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(pairs_per_task) == pairs_df.distinct().count() == 3_000 * 2_999 // 2
    assert max(pairs_per_task) < sum(pairs_per_task) / 5


def test_salting_splits_hundreds_of_hot_keys_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 10)
    lookup_df = spark.range(25_000).selectExpr("id AS number", "int(id % 250) AS key")
    with settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.skewJoin.enabled": False}
    ):
        joined_df = enrich(
            spark.range(250), Lookup(lookup_df, "id", "key", ["number"], salt="number")
        )
        result = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result.number) == list(range(25_000))
    assert result.groupby("id").task.nunique().min() > 1


@pytest.mark.parametrize(
    "job", [layer_reconciliation, monthly_sales_trend, customer_report]
)
def test_sales_are_scanned_once(spark, small_data, job):
    plan = get_physical_plan(job(spark, small_data))
    assert len(re.findall(r"FileScan parquet \[sls_", plan)) == 1


def test_build_warehouse_joins_sales_twice(spark, small_data):
    node = build_warehouse(spark, small_data)._jdf.queryExecution().optimizedPlan()
    join_count = 0
    while node.children().nonEmpty():
        node, join_count = node.children().head(), join_count + (
            node.nodeName() == "Join"
        )
    assert "sls_ord_num" in node.toString() and join_count == 2


def test_hot_key_detection_skips_surrogate_key_generation(spark, small_data):
    plan = (
        StarSchema.over_folder(spark, small_data)
        .fact_sales._jdf.queryExecution()
        .optimizedPlan()
    )
    subqueries = plan.subqueriesAll().mkString("\0").split("\0")
    hot_key_subqueries = [
        subquery for subquery in subqueries if "map_from_entries" in subquery
    ]
    assert hot_key_subqueries and not any(
        "_range" in subquery for subquery in hot_key_subqueries
    )


def test_star_graph_contracts_in_two_iterations_without_python_or_single_partition(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df, purpose):
        plans.append((purpose, get_physical_plan(df)))
        return materialize(df, purpose)

    monkeypatch.setattr(components, "materialize", materialize_spy)
    groups_df = resolve_identities(
        spark.range(5_000).selectExpr("id AS cst_id", "'K1' AS cst_key")
    )
    assert groups_df.select("group_id", "group_size").distinct().collect() == [
        (0, 5_000)
    ]
    assert [purpose for purpose, _ in plans].count("leaders") <= 2
    assert not any(
        re.search("Coalesce|SinglePartition|Python|Arrow", plan) for _, plan in plans
    )
