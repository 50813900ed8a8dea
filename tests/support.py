"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratamart.definitions import build_definition_sql
from stratamart.schemas import SOURCES
from stratamart.sources import files
from stratamart.sources.parquet import table_path
from stratamart.sources.versions import VersionLog

# Synthetic customers and orders; the last customer line is deliberately malformed.
EXTRACTS = {
    "crm_cust_info": [
        "1,K1,An,Roe,S,F,2024-01-01",
        "1,K1, Ann,Roe,m,,2024-02-01",
        "two,K2,Bo,Poe,S,M,",
    ],
    "crm_prd_info": [
        "1,AA-01-P1,Tent,5,M,2023-01-01,",
        "2,AA-01-P1,Tent,6,M,2024-01-01,",
    ],
    "crm_sales_details": [
        "SO1,p1,1,20240305,20240306,20240310,20,2,10",
        "SO2,P9,9,0,0,0,,1,7",
    ],
    "erp_loc_a101": ["K-1,DE"],
    "erp_cust_az12": ["NASK1,1990-05-06,female"],
    "erp_px_cat_g1v2": ["AA_01,Shelter,Tents,Yes"],
}


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` may also be a DDL string or source table name."""
    if isinstance(schema, str):
        schema = SOURCES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all source tables as Parquet (empty if not in ``tables``) and return the directory."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SOURCES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def write_extracts(output_dir: Path, leave_out: str | None = None) -> str:
    """Write the sample CSV extracts, one subdirectory per table, and return the root directory."""
    for table, lines in EXTRACTS.items():
        if table != leave_out:
            (output_dir / table).mkdir(parents=True, exist_ok=True)
            (output_dir / table / "extract.csv").write_text(
                "\n".join(["header", *lines])
            )
    return str(output_dir)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any task that evaluates a row."""
    return df.where(
        F.assert_true(F.spark_partition_id() < 0, "stopped on purpose").isNull()
    )


@contextmanager
def stopped_before_publishing(log: VersionLog) -> Iterator[None]:
    """Inject a failure between the data write and the commit to ``log``; expect the block to raise."""
    original_create_marker = files.create_marker

    def fail_on_commit(spark: SparkSession, path: str, text: str) -> None:
        if path.startswith(log.path):
            raise OSError("stopped on purpose")
        original_create_marker(spark, path, text)

    with patch.object(files, "create_marker", fail_on_commit):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(
        map(tuple, result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    return run_sql(data_dir, build_definition_sql(name))


def assert_results_equal(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after ``collect`` it includes the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(a: object, b: object) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9) if both_floats else a == b
