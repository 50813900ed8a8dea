"""Test that streaming results are independent of arrival order, batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stratamart import schemas
from stratamart.plans.star import StarSchema
from stratamart.plans.warehouse import Warehouse
from stratamart.sources.csv_extracts import stream_lines
from stratamart.sources.parquet import read_table, stream_table, table_path
from stratamart.streaming.ingest import BronzeStream, FactStream
from stratamart.streaming.master_data import LatestCustomersStream, ProductHistoryStream
from stratamart.streaming.sales import (
    DailySalesStream,
    OrderTotalsStream,
    SalesQualityStream,
)
from tests.support import (
    assert_results_equal,
    run_sql_definition,
    sorted_rows,
    run_sql,
    stopped_before_publishing,
)

FILES = 4

# SQL definition name -> (source table, factory that builds the job for a data directory).
STREAMS = {
    "stream_fact_sales": (
        schemas.SALES,
        lambda spark, path, data_dir: FactStream(
            spark, path, StarSchema.over_folder(spark, data_dir)
        ),
    ),
    "stream_daily_sales": (
        schemas.SALES,
        lambda spark, path, data_dir: DailySalesStream(
            spark, path, StarSchema.over_folder(spark, data_dir)
        ),
    ),
    "stream_latest_customers": (
        schemas.CUSTOMERS,
        lambda spark, path, data_dir: LatestCustomersStream(spark, path),
    ),
    "stream_product_history": (
        schemas.PRODUCTS,
        lambda spark, path, data_dir: ProductHistoryStream(spark, path),
    ),
    "stream_order_totals": (
        schemas.SALES_DELTA,
        lambda spark, path, data_dir: OrderTotalsStream(spark, path),
    ),
    "stream_sales_quality": (
        schemas.SALES_DELTA,
        lambda spark, path, data_dir: SalesQualityStream(
            spark,
            path,
            read_table(spark, data_dir, schemas.CUSTOMERS),
            read_table(spark, data_dir, schemas.PRODUCTS),
        ),
    ),
}


def remove_batch_commit(table_dir: str, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash just after the batch was written."""
    for commit_file in Path(table_dir, "_checkpoint", "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_restart_is_idempotent_and_preserves_lookups(
    spark, tmp_path, awkward_data, empty_data, name
):
    table, create_job = STREAMS[name]
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "table")
    delta_union_sql = "UNION ALL SELECT * EXCLUDE (extract_date) FROM crm_cust_delta"
    rows = run_sql(
        awkward_data,
        f"FROM {table} {delta_union_sql if table == schemas.CUSTOMERS else ''}",
    )
    Path(table_path(input_dir, table)).mkdir(parents=True)

    def write_and_ingest(file_indices, lookup_dir):
        for file_index in file_indices:
            part = rows.take(list(range(file_index, rows.num_rows, FILES)))
            pq.write_table(part, f"{table_path(input_dir, table)}/{file_index}.parquet")
        stream = stream_table(spark, input_dir, table, maxFilesPerTrigger="1")
        return create_job(spark, output_dir, lookup_dir).catch_up(stream)

    write_and_ingest([0, 1], lookup_dir=awkward_data)
    remove_batch_commit(output_dir, 1)
    result = write_and_ingest([2, 3], lookup_dir=empty_data)
    assert_results_equal(result, run_sql_definition(awkward_data, name))


def test_csv_files_are_ingested_exactly_once_across_failures(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = BronzeStream(Warehouse.scratch(spark).bronze, schemas.LOCATIONS)

    def write_and_ingest(*names):
        for name in names:
            # The last line is deliberately one field short.
            (input_dir / f"{name}.csv").write_text(
                f"cid,cntry\n{name},DE\n{name},DE\n{name}\n"
            )
        return job.catch_up(stream_lines(spark, str(input_dir)))

    write_and_ingest("a", "b")
    remove_batch_commit(job.path, 0)
    with stopped_before_publishing(job.log):
        write_and_ingest("c")
    assert job.result().count() == 4
    assert sorted_rows(write_and_ingest("d")) == [(name, "DE") for name in "aabbccdd"]
    rejected_df = job.quarantine().select("line_text", "line_no", "reason")
    assert sorted_rows(rejected_df) == [(name, 4, "field_count") for name in "abcd"]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = BronzeStream(Warehouse.scratch(spark).bronze, schemas.LOCATIONS)
    query = job.start(stream_lines(spark, str(input_dir)), every="100 milliseconds")
    try:
        for file_count, name in enumerate("ab", start=1):
            (tmp_path / "arriving").write_text(f"cid,cntry\n{name},DE\n")
            (tmp_path / "arriving").rename(input_dir / f"{name}.csv")
            while job.log.number < file_count:
                query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.result()) == [("a", "DE"), ("b", "DE")]
