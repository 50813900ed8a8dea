"""End-to-end CLI tests, from CSV ingestion to SQL queries."""

import pytest

from stratamart.cli import main
from stratamart.plans.csv_export import read_csv
from stratamart.plans.star import FACT_SCHEMA
from tests.support import (
    assert_results_equal,
    run_sql_definition,
    sorted_rows,
    write_extracts,
)


def test_builds_profiles_merges_and_queries_warehouse(
    spark, tmp_path, awkward_data, capsys
):
    def run_cli(*args):
        assert main([*args, "--warehouse", str(tmp_path / "warehouse")]) == 0
        return capsys.readouterr().out

    source_dir = write_extracts(tmp_path / "source")
    assert (
        run_cli("build", "--source", source_dir, "--load-time", "2025-01-01").count(
            "loaded"
        )
        == 12
    )
    assert "prefixed_values" in run_cli("profile")
    assert "Germany" in run_cli(
        "sql", "SELECT * FROM fact_sales NATURAL JOIN dim_customers"
    )
    assert "2024-03-01" in run_cli("store-gold")
    assert "new_amount" in run_cli("merge", "--data", awkward_data)
    assert "true" in run_cli("sql", "SELECT count(*) > 2 FROM gold.fact_sales")

    merged_rows = sorted_rows(spark.table("gold.fact_sales"))
    run_cli("load-silver")
    run_cli("store-gold")
    assert (
        sorted_rows(spark.table("snapshot.fact_sales").drop("order_month"))
        == merged_rows
    )
    export_dir = run_cli("export", "--target", str(tmp_path / "csv")).strip()
    assert (
        sorted_rows(read_csv(spark, f"{export_dir}/fact_sales", FACT_SCHEMA))
        == merged_rows
    )
    run_cli("recreate")
    assert spark.table("gold.fact_sales").isEmpty()


def test_failed_load_is_reported_with_exit_code_one(spark, tmp_path, capsys):
    path_args = [
        "--source",
        write_extracts(tmp_path / "source"),
        "--warehouse",
        str(tmp_path / "w"),
    ]
    assert (
        main(["load-bronze", *path_args, "--location", "erp_loc_a101=absent.csv"]) == 1
    )
    stderr = capsys.readouterr().err
    assert "absent.csv" in stderr and stderr.count("skipped") == 2


def test_jobs_are_listed_and_run_by_name(spark, tmp_path, small_data, capsys):
    main(["jobs"])
    assert "key_violations" in capsys.readouterr().out
    main(
        ["run", "key_violations", "--data", small_data, "--out", str(tmp_path / "out")]
    )
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql_definition(small_data, "key_violations"),
    )
    with pytest.raises(SystemExit, match="No such job"):
        main(["run", "absent", "--data", small_data])


def test_stream_command_is_idempotent(spark, tmp_path, small_data):
    job = "stream_sales_quality"
    table_dir = str(tmp_path / "table")
    for output_dir in (str(tmp_path / "first"), str(tmp_path / "second")):
        main(
            [
                "stream",
                job,
                "--data",
                small_data,
                "--table",
                table_dir,
                "--out",
                output_dir,
            ]
        )
        assert_results_equal(
            spark.read.parquet(output_dir), run_sql_definition(small_data, job)
        )


def test_follow_command_ingests_files_once(spark, tmp_path, capsys):
    source_dir = f"{write_extracts(tmp_path / 'source')}/crm_cust_info"
    for _ in range(2):
        main(
            [
                "follow",
                "crm_cust_info",
                "--source",
                source_dir,
                "--warehouse",
                str(tmp_path / "w"),
            ]
        )
        assert capsys.readouterr().out == "2 rows stored, 1 lines rejected\n"
