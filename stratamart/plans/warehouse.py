"""The persisted warehouse and the jobs that load CSV files through bronze, silver and gold."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stratamart import schemas
from stratamart.operators.cleansing import add_load_time
from stratamart.plans.cleaning import make_cleaning_reader
from stratamart.plans.gold_views import build_view_queries
from stratamart.plans.load_report import LoadReport
from stratamart.plans.star import StarSchema
from stratamart.plans.stored_star import MONTH_COLUMN, StarTables, StoredStarSchema
from stratamart.session import apply_join_settings, new_scratch_folder
from stratamart.sources import files
from stratamart.sources.archive import unpacked_source_path
from stratamart.sources.catalog import LandingLayer, Layer, RowCounts
from stratamart.sources.parquet import TableReader

ALL_TABLES = tuple(schemas.BRONZE)

TableSchemas = Mapping[str, StructType]


class Warehouse:
    """Bronze, silver and gold layers under ``root``, registered in the catalog as ``<prefix><layer>``.

    Every job overwrites its target, so a failed job can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        bronze: TableSchemas = schemas.BRONZE,
        silver: TableSchemas = schemas.SILVER,
    ):
        self.spark = apply_join_settings(spark)
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self.bronze = LandingLayer(
            spark, f"{prefix}bronze", f"{self.root}/bronze", bronze
        )
        self.silver = Layer(spark, f"{prefix}silver", f"{self.root}/silver", silver)
        self.gold = Layer(spark, f"{prefix}gold", f"{self.root}/gold", {})
        self.snapshot = Layer(spark, f"{prefix}snapshot", f"{self.root}/snapshot", {})
        self.stored_star = StoredStarSchema(spark, self.snapshot.folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with unique database names in the shared scratch folder."""
        return cls(
            spark,
            new_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def declare(self) -> None:
        """Register the layers and their tables in the catalog, preserving existing data."""
        self.bronze.declare()
        self.silver.declare()
        self.publish_gold()
        self._declare_snapshot()

    def recreate_tables(self, bronze: TableSchemas, silver: TableSchemas) -> None:
        """Drop the bronze and silver tables and recreate them empty with the given schemas."""
        self.bronze.recreate(bronze)
        self.silver.recreate(silver)
        if self.spark.catalog.databaseExists(self.gold.name):
            self.publish_gold()

    def load_bronze(
        self,
        source_folder: str,
        tables: Sequence[str] = ALL_TABLES,
        locations: Mapping[str, str] | None = None,
        report: LoadReport | None = None,
    ) -> LoadReport:
        """Refresh the bronze tables from CSV extracts, quarantining rows that fail to parse.

        ``source_folder`` contains either ``source_crm`` and ``source_erp`` with the six source
        files, or one subfolder per table. ``locations`` overrides a table's source with a file,
        folder or glob pattern relative to ``source_folder``.
        """

        def load_table(table: str) -> RowCounts:
            return self.bronze.load(
                table, self._locate(source_folder, table, locations or {})
            )

        report = report or LoadReport()
        self.bronze.declare(*tables)
        report.run("bronze", tables, load_table)
        return report

    def load_silver(
        self,
        load_time: datetime,
        tables: Sequence[str] = ALL_TABLES,
        bronze: TableReader | None = None,
        report: LoadReport | None = None,
    ) -> LoadReport:
        """Refresh the silver tables from the bronze layer, or from the ``bronze`` reader if given."""
        if bronze is None:
            self.bronze.declare(*tables)
        read_cleaned = make_cleaning_reader(bronze or self.bronze.read, load_time)

        def load_table(table: str) -> RowCounts:
            cleaned_df = add_load_time(
                read_cleaned(table), schemas.LOAD_TIME_COLUMN, load_time
            )
            return self.silver.replace(table, cleaned_df)

        report = report or LoadReport()
        self.silver.declare(*tables)
        report.run("silver", tables, load_table)
        return report

    def star(self) -> StarSchema:
        """Return a star schema backed by the persisted silver tables."""
        self.silver.declare()
        return StarSchema(self.silver.read)

    def publish_gold(self) -> None:
        """Register the gold views in the catalog. They store no data and reference silver by name.

        Temporary views also let this session query the fact and dimensions by unqualified name.
        """
        self.silver.declare()
        self.gold.declare()
        for view, query in build_view_queries(self.silver, self.gold).items():
            self.gold.create_view(view, query)
        for view in StarTables._fields:
            qualified_name = self.gold.full_name(view)
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM {qualified_name}"
            )

    def store_gold(self) -> StarTables:
        """Materialize the current gold data as the ``snapshot.*`` tables."""
        tables = self.stored_star.store(self.star())
        self._declare_snapshot()
        return tables

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or failed loads. The warehouse never deletes them."""
        logs = [
            layer.log(table)
            for layer in (self.bronze, self.silver)
            for table in ALL_TABLES
        ]
        logs.append(self.stored_star.log)
        return [folder for log in logs for folder in log.unused_folders()]

    def build(
        self,
        source_folder: str,
        load_time: datetime,
        locations: Mapping[str, str] | None = None,
    ) -> LoadReport:
        """Load bronze and silver from a folder of CSV extracts, then publish the gold views."""
        report = self.load_bronze(source_folder, locations=locations)
        self.load_silver(load_time, bronze=self.bronze.read, report=report)
        self.publish_gold()
        return report

    def _declare_snapshot(self) -> None:
        self.snapshot.declare()
        version = self.stored_star.log.latest()
        if version:
            for table, df in self.stored_star.read()._asdict().items():
                partition_col = MONTH_COLUMN if MONTH_COLUMN in df.columns else None
                self.snapshot.expose(table, version, df.schema, partition_col)

    def _locate(
        self, source_folder: str, table: str, locations: Mapping[str, str]
    ) -> str:
        if table in locations:
            return f"{source_folder}/{locations[table]}"
        default_path = f"{source_folder}/{schemas.SOURCE_FILES[table]}"
        candidate_paths = [
            default_path,
            f"{source_folder}/{table}",
            unpacked_source_path(source_folder, table),
        ]
        return next(
            (path for path in candidate_paths if files.exists(self.spark, path)),
            default_path,
        )


def build_warehouse(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    load_time: datetime,
    locations: Mapping[str, str] | None = None,
) -> LoadReport:
    """Build or rebuild the entire warehouse in ``warehouse_folder`` from CSV extracts."""
    return Warehouse(spark, warehouse_folder).build(source_folder, load_time, locations)
