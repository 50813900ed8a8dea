"""Lossless CSV export of the star schema for BI and spreadsheet tools."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratamart import schemas
from stratamart.plans.star import (
    CUSTOMER_RENAMES,
    FACT_SCHEMA,
    PRODUCT_RENAMES,
    StarSchema,
)
from stratamart.plans.stored_star import StarTables
from stratamart.session import materialize, run_concurrently
from stratamart.sources.versions import VersionLog

_SILVER_TYPES = {
    field.name: field.dataType for schema in schemas.SILVER.values() for field in schema
}

EXPORT_SCHEMAS = {
    "dim_customers": schemas.layout(
        customer_key=schemas.BIGINT,
        **{new: _SILVER_TYPES[old] for old, new in CUSTOMER_RENAMES.items()},
    ),
    "dim_products": schemas.layout(
        product_key=schemas.BIGINT,
        **{new: _SILVER_TYPES[old] for old, new in PRODUCT_RENAMES.items()},
    ),
    "fact_sales": FACT_SCHEMA,
}

# RFC 4180 quoting with a header in every file. Null is an empty field, and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class LossyExportError(RuntimeError):
    """Raised when the rows read back from an export do not match the rows written."""


class CsvExport:
    """Versioned CSV exports in a target folder. Each is validated before it replaces the last."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.log = VersionLog(spark, target)

    @property
    def folder(self) -> str:
        """Path of the current export, which contains one subfolder per table."""
        latest = self.log.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been exported to {self.log.path}")
        return latest.folder

    def write(self, star: StarSchema) -> StarTables:
        """Export both dimensions and the fact table that references them, then read them back."""
        customers_df, products_df = run_concurrently(
            self.spark,
            partial(materialize, star.dim_customers, "customers"),
            partial(materialize, star.dim_products, "products"),
        )
        fact_df = star.fact_over(products_df, customers_df)
        tables = StarTables(customers_df, products_df, fact_df)._asdict()
        with self.log.publishing() as folder:
            run_concurrently(
                self.spark,
                *[partial(self._write, folder, *item) for item in tables.items()],
            )
        return self.read()

    def read(self) -> StarTables:
        """Read the current export using the declared schemas."""
        return StarTables(
            **{name: self._read(self.folder, name) for name in EXPORT_SCHEMAS}
        )

    def _write(self, folder: str, table: str, df: DataFrame) -> None:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        metrics = F.count("*").alias("rows"), F.sum(row_hash.cast("decimal(20)")).alias(
            "checksum"
        )
        observation = Observation()
        df.observe(observation, *metrics).write.options(**_CSV_OPTIONS).csv(
            f"{folder}/{table}"
        )
        read_metrics = self._read(folder, table).agg(*metrics).first().asDict()
        if read_metrics != observation.get:
            raise LossyExportError(
                f"{table} was written as {observation.get} but reads back as {read_metrics}"
            )

    def _read(self, folder: str, table: str) -> DataFrame:
        return read_csv(self.spark, f"{folder}/{table}", EXPORT_SCHEMAS[table])


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder of exported CSV files."""
    # Use a null sentinel that never occurs in the data; otherwise Spark also reads "" as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(folder, multiLine=True, mode="FAILFAST")
