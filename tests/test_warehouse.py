"""Tests for warehouse loads, load failures and reloads, using synthetic extracts."""

import uuid
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stratamart import schemas
from stratamart.incremental.daily import DailyMerge
from stratamart.plans import queries, stored_star
from stratamart.plans.csv_export import CsvExport
from stratamart.plans.load_report import LoadFailed
from stratamart.plans.star import StarSchema, build_fact
from stratamart.plans.stored_star import DanglingKeyError, StarTables
from stratamart.plans.warehouse import Warehouse
from stratamart.sources import catalog
from stratamart.sources.csv_extracts import stream_lines
from stratamart.sources.parquet import make_folder_reader
from stratamart.streaming.ingest import BronzeStream
from tests.support import (
    EXTRACTS,
    assert_results_equal,
    run_sql_definition,
    inject_task_failure,
    make_df,
    sorted_rows,
    write_extracts,
    write_tables,
)

LOAD_TIME = datetime(2025, 3, 30, 2, 30)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house's"), f"test_{uuid.uuid4().hex}_")


@pytest.fixture
def source(tmp_path) -> str:
    return write_extracts(tmp_path / "source")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse directory under database names not yet in the catalog."""
    reopened = Warehouse(warehouse.spark, warehouse.root, f"test_{uuid.uuid4().hex}_")
    reopened.declare()
    return reopened


def collect_fact_keys(fact_df):
    return sorted_rows(fact_df.select("order_number", "product_key", "customer_key"))


def test_build_reports_each_table_and_is_idempotent(spark, warehouse, source):
    for _ in range(2):
        report = warehouse.build(source, LOAD_TIME)
        assert collect_fact_keys(spark.table("fact_sales")) == [
            ("SO1", 1, 1),
            ("SO2", None, None),
        ]

    assert [(load.layer, load.status) for load in report.loads] == (
        [("bronze", "loaded")] * 6 + [("silver", "loaded")] * 6
    )
    customer_row_counts = [
        load.rows for load in report.loads if load.table == schemas.CUSTOMERS
    ]
    assert customer_row_counts == [(2, 1), (1, 0)]
    birth_date = date(1990, 5, 6)
    create_date = date(2024, 2, 1)
    assert sorted_rows(spark.table("dim_customers")) == [
        (
            1,
            1,
            "K1",
            "Ann",
            "Roe",
            "Germany",
            "Married",
            "Female",
            birth_date,
            create_date,
        )
    ]
    load_times_df = (
        warehouse.silver.read(schemas.SALES).select(schemas.LOAD_TIME_COLUMN).distinct()
    )
    assert sorted_rows(load_times_df) == [(LOAD_TIME,)]
    quarantine_df = warehouse.bronze.quarantine(schemas.CUSTOMERS).drop("file_path")
    assert sorted_rows(quarantine_df) == [
        (4, "two,K2,Bo,Poe,S,M,", "bad_integer", "cst_id")
    ]
    assert len(warehouse.unused_folders()) == 12


def test_missing_source_aborts_load_and_rerun_completes_it(warehouse, tmp_path):
    def count_bronze_rows():
        return [warehouse.bronze.read(table).count() for table in schemas.BRONZE]

    source_dir = write_extracts(tmp_path / "source", leave_out=schemas.SALES)
    with pytest.raises(LoadFailed, match=schemas.SALES) as exc_info:
        warehouse.build(source_dir, LOAD_TIME)
    loads = exc_info.value.report.loads
    assert [load.status for load in loads] == ["loaded"] * 2 + ["failed"] + [
        "skipped"
    ] * 3
    assert [load.table for load in loads if load.error] == [schemas.SALES]
    assert count_bronze_rows() == [2, 2, 0, 0, 0, 0]

    warehouse.load_bronze(write_extracts(tmp_path / "source"))
    assert count_bronze_rows() == [2, 2, 2, 1, 1, 1]


def test_views_reflect_only_successful_silver_refreshes(spark, warehouse, source):
    warehouse.build(source, LOAD_TIME)
    with pytest.raises(LoadFailed, match="stopped on purpose"):
        warehouse.load_silver(
            LOAD_TIME,
            bronze=lambda table: inject_task_failure(warehouse.bronze.read(table)),
        )
    assert warehouse.silver.read(schemas.CUSTOMERS).count() == 1

    Path(source, "late.csv").write_text("header\n0,K0,Al,Doe,S,M,\n9,K9,Cy,Doe,S,M,\n")
    warehouse.load_bronze(
        source, [schemas.CUSTOMERS], locations={schemas.CUSTOMERS: "late.csv"}
    )
    warehouse.load_silver(LOAD_TIME, [schemas.CUSTOMERS])
    assert collect_fact_keys(spark.sql("SELECT * FROM fact_sales")) == [
        ("SO1", 1, None),
        ("SO2", None, 2),
    ]


def test_gold_views_match_sql_definitions_in_new_session(spark, warehouse, mixed_data):
    warehouse.load_silver(
        schemas.FULL_LOAD_TIME, bronze=make_folder_reader(spark, mixed_data)
    )
    warehouse.publish_gold()
    for view in StarTables._fields:
        view_df = spark.newSession().table(f"{warehouse.gold.name}.{view}")
        assert_results_equal(view_df, run_sql_definition(mixed_data, view))


def test_views_handle_skewed_dimension_join_keys(spark, warehouse, tmp_path):
    rows_by_table = {
        schemas.CUSTOMERS: [(n, f"K{n}", *[None] * 5) for n in (1, 2)],
        schemas.LOCATIONS: [("K1", f"Land {n % 2}") for n in range(2_500)],
        schemas.PRODUCTS: [(n, f"{n:05}-P", *[None] * 5) for n in range(2_100)],
        schemas.SALES: [
            ("O", *keys, *[None] * 6) for keys in [("p", 2), ("Q", 1), (None, None)]
        ],
    }
    data_dir = write_tables(tmp_path / "tables", rows_by_table)
    warehouse.load_silver(LOAD_TIME, bronze=make_folder_reader(spark, data_dir))
    warehouse.publish_gold()
    assert_results_equal(
        warehouse.gold.read("fact_sales"), run_sql_definition(data_dir, "fact_sales")
    )
    assert_results_equal(
        warehouse.star().fact_sales, run_sql_definition(data_dir, "fact_sales")
    )


def test_views_match_silver_after_partial_load_in_another_session(
    spark, warehouse, source
):
    warehouse.build(source, LOAD_TIME)
    assert collect_fact_keys(spark.table("fact_sales")) == [
        ("SO1", 1, 1),
        ("SO2", None, None),
    ]
    other_warehouse = Warehouse(spark.newSession(), warehouse.root, warehouse.prefix)
    Path(source, schemas.CUSTOMERS, "more.csv").write_text("header\n9,K9,Cy,Doe,S,M,")
    Path(source, schemas.SALES, "more.csv").write_text("header\nSO3,P1,9,,,,,,")
    other_warehouse.load_bronze(source, [schemas.CUSTOMERS, schemas.SALES])

    def read_with_sales_failure(table):
        df = other_warehouse.bronze.read(table)
        return inject_task_failure(df) if table == schemas.SALES else df

    with pytest.raises(LoadFailed, match=schemas.SALES):
        other_warehouse.load_silver(LOAD_TIME, bronze=read_with_sales_failure)
    assert collect_fact_keys(spark.table("fact_sales")) == [
        ("SO1", 1, 1),
        ("SO2", None, 2),
    ]
    other_warehouse.load_silver(LOAD_TIME, [schemas.SALES])
    assert collect_fact_keys(warehouse.gold.read("fact_sales"))[2:] == [("SO3", 1, 2)]


@pytest.mark.parametrize("compaction_share", [0, 1_000], ids=["compacted", "squashed"])
def test_batch_loads_streams_and_merges_write_to_same_tables(
    spark, warehouse, source, tmp_path, monkeypatch, compaction_share
):
    monkeypatch.setattr(catalog, "MAX_PENDING_APPENDS", 2)
    monkeypatch.setattr(catalog, "COMPACTION_SHARE", compaction_share)
    warehouse.load_bronze(source, [schemas.SALES])
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def ingest_order(order_number):
        (landing_dir / f"{order_number}.csv").write_text(
            f"header\n{order_number},P1,1,,,,,,\n{order_number} is cut short"
        )
        BronzeStream(warehouse.bronze, schemas.SALES).catch_up(
            stream_lines(spark, str(landing_dir))
        )

    def get_order_numbers(layer):
        return " ".join(row[0] for row in sorted_rows(layer.read(schemas.SALES)))

    ingest_order("SO3")
    assert get_order_numbers(reopen_warehouse(warehouse).bronze) == "SO1 SO2 SO3"
    ingest_order("SO4")
    warehouse.load_silver(LOAD_TIME, [schemas.SALES])
    assert (
        get_order_numbers(warehouse.bronze)
        == get_order_numbers(warehouse.silver)
        == "SO1 SO2 SO3 SO4"
    )

    extracts = {
        schemas.SALES_DELTA: [
            (o, *[None] * 8, date(2025, 4, 1)) for o in ("so3", "SO5")
        ]
    }
    daily_reader = make_folder_reader(spark, write_tables(tmp_path / "daily", extracts))
    DailyMerge(warehouse).run(daily_reader, LOAD_TIME)
    ingest_order("SO6")
    DailyMerge(warehouse).publish(LOAD_TIME)
    assert get_order_numbers(warehouse.silver) == "SO1 SO2 SO4 SO5 SO6 so3"
    quarantine_df = warehouse.bronze.quarantine(schemas.SALES).select(
        "line_no", "line_text"
    )
    assert sorted_rows(quarantine_df) == [(3, f"SO{n} is cut short") for n in (3, 4, 6)]


def test_source_files_are_resolved_from_base_directory(warehouse, tmp_path):
    for table, relative_path in schemas.SOURCE_FILES.items():
        file = tmp_path / "delivery" / relative_path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(["header", *EXTRACTS[table]]))
        file.with_name("notes.csv").write_text("not\nan,extract")
    report = warehouse.load_bronze(str(tmp_path / "delivery"))
    assert [load.rows for load in report.loads] == [
        (2, 1),
        (2, 0),
        (2, 0),
        (1, 0),
        (1, 0),
        (1, 0),
    ]


def test_schema_change_takes_effect(spark, warehouse, source):
    def collect_aisles():
        return sorted_rows(
            warehouse.silver.read(schemas.CATEGORIES).select("id", "aisle")
        )

    warehouse.build(source, LOAD_TIME)
    bronze_schema = schemas.layout(
        schemas.BRONZE[schemas.CATEGORIES], aisle=schemas.INT
    )
    layer_schemas = (
        schemas.BRONZE | {schemas.CATEGORIES: bronze_schema},
        schemas.SILVER
        | {schemas.CATEGORIES: schemas.with_load_time_field(bronze_schema)},
    )
    Warehouse(spark, warehouse.root, warehouse.prefix, *layer_schemas).declare()
    assert collect_aisles() == [("AA_01", None)]

    warehouse.recreate_tables(*layer_schemas)
    assert (
        warehouse.bronze.read(schemas.SALES).isEmpty()
        and spark.table("dim_products").isEmpty()
    )
    warehouse.bronze.replace(
        schemas.CATEGORIES,
        make_df(spark, bronze_schema, [("BB_02", "B", "B", "No", 7)]),
    )
    warehouse.load_silver(LOAD_TIME, [schemas.CATEGORIES])
    assert collect_aisles() == [("BB_02", 7)]


def test_csv_export_uses_minimal_quoting_and_round_trips(spark, tmp_path):
    quoted_names = [
        "",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "cr\ralone",
        "both\r\nends",
    ]
    unquoted_names = [None, " padded\t", "back\\slash\\", "é中", "NULL", "x" * 50_000]
    indexed_names = enumerate(quoted_names + unquoted_names)
    products = [
        (n, f"AA-01-{n:02}", name, 1, "M", None, None) for n, name in indexed_names
    ]
    star = StarSchema.over_folder(
        spark, write_tables(tmp_path / "tables", {schemas.PRODUCTS: products})
    )
    export = CsvExport(spark, str(tmp_path / "csv"))
    for _ in range(2):
        assert sorted_rows(export.write(star).dim_products) == sorted_rows(
            star.dim_products
        )

    files = Path(export.folder).glob("dim_products/*.csv")
    csv_contents = [file.read_bytes().decode() for file in files]
    assert all(text.startswith("product_key,product_id,") for text in csv_contents)
    expected_fields = ['"' + name.replace('"', '""') + '"' for name in quoted_names]
    expected_fields += [name or "" for name in unquoted_names]
    for product_number, field in enumerate(expected_fields):
        assert f",{product_number:02},{field},AA_01," in "".join(csv_contents)


def test_reopened_warehouse_reads_existing_data(warehouse, source):
    warehouse.load_bronze(source, [schemas.SALES])
    reopened = reopen_warehouse(warehouse)
    assert reopened.bronze.read(schemas.SALES).count() == 2
    for table, schema in schemas.SILVER.items():
        assert reopened.silver.read(table).schema == schema


def test_star_schema_with_dangling_keys_is_not_published(
    warehouse, source, monkeypatch
):
    warehouse.build(source, LOAD_TIME)
    published_keys = collect_fact_keys(warehouse.store_gold().fact_sales)
    star_store = warehouse.stored_star
    partition_dirs = {
        Path(file).parent.name for file in star_store.read().fact_sales.inputFiles()
    }
    assert partition_dirs == {
        "order_month=2024-03-01",
        "order_month=__HIVE_DEFAULT_PARTITION__",
    }

    def build_fact_with_dangling_keys(*tables):
        return build_fact(*tables).withColumn("product_key", F.col("product_key") + 41)

    monkeypatch.setattr(stored_star, "build_fact", build_fact_with_dangling_keys)
    with pytest.raises(DanglingKeyError, match="product_key 42"):
        warehouse.store_gold()
    assert collect_fact_keys(star_store.read().fact_sales) == published_keys
    assert collect_fact_keys(warehouse.snapshot.read("fact_sales")) == published_keys
    assert (
        collect_fact_keys(reopen_warehouse(warehouse).snapshot.read("fact_sales"))
        == published_keys
    )


def test_preview_returns_ten_fact_rows(spark, small_data):
    preview = sorted_rows(queries.preview_rows(spark, small_data))
    assert len(preview) == 10
    assert Counter(preview) <= Counter(
        sorted_rows(run_sql_definition(small_data, "fact_sales"))
    )
