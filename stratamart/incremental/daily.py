"""Daily incremental job that merges CRM extracts to keep gold current between full loads."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stratamart import schemas
from stratamart.incremental.customers import CustomerTable
from stratamart.incremental.products import ProductHistory
from stratamart.incremental.sales import MonthlyTotals, SalesTable
from stratamart.operators.cleansing import add_load_time
from stratamart.plans.star import StarSchema
from stratamart.plans.warehouse import Warehouse
from stratamart.session import run_concurrently
from stratamart.sources.parquet import TableReader
from stratamart.sources.versions import VersionKind


class MergedTables:
    """The three cleaned CRM tables under one folder. To recover from a failure, retry the step."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.customers = CustomerTable(spark, f"{folder}/{schemas.CUSTOMERS}")
        self.products = ProductHistory(spark, f"{folder}/{schemas.PRODUCTS}")
        self.sales = SalesTable(spark, f"{folder}/{schemas.SALES}")
        self.by_name = dict(
            zip(schemas.DELTAS, (self.customers, self.products, self.sales))
        )

    def seed(self, read_bronze: TableReader, load_time: datetime) -> None:
        """Load the full extract into any table that has never been written."""
        unseeded = [
            name for name, table in self.by_name.items() if not table.log.number
        ]
        run_concurrently(
            self.spark,
            *[partial(self.add, n, read_bronze(n), load_time) for n in unseeded],
        )

    @property
    def seeded(self) -> bool:
        """Whether the full extract has been loaded into all three tables."""
        return all(table.log.number for table in self.by_name.values())

    def add(
        self,
        table: str,
        raw_df: DataFrame,
        load_time: datetime,
        progress: int | None = None,
    ) -> None:
        """Ingest raw rows that belong to the full extract."""
        if table == schemas.CUSTOMERS:
            self.customers.merge(raw_df, load_time, progress)
        else:
            self.by_name[table].add(raw_df, progress)

    def merge(self, read_extract: TableReader, load_time: datetime) -> None:
        """Merge daily extracts; sales go last, after the customers and products they reference."""
        run_concurrently(
            self.spark,
            lambda: self.customers.merge(
                read_extract(schemas.CUSTOMER_DELTA), load_time
            ),
            lambda: self.products.merge(read_extract(schemas.PRODUCT_DELTA)),
        )
        self.sales.merge(read_extract(schemas.SALES_DELTA))

    def cleaned(self) -> dict[str, DataFrame]:
        """Return a snapshot of each table's cleaned columns, unaffected by later merges."""
        return {
            name: table.read().select(*schemas.CLEANED[name].names)
            for name, table in self.by_name.items()
        }

    def versions(self) -> dict[str, int]:
        """Return each table's current version number."""
        return {name: table.log.number for name, table in self.by_name.items()}

    def unshared_with(
        self, versions: Mapping[str, int]
    ) -> dict[str, tuple[DataFrame, DataFrame]]:
        """Return each table's (old, new) rows not shared by the given and current versions."""
        return {
            name: table.changes_between(versions[name], table.log.number)
            for name, table in self.by_name.items()
        }

    def star(self, read_silver: TableReader) -> StarSchema:
        """Build the star schema from the merged CRM tables and the silver ERP tables."""
        merged = self.cleaned()
        return StarSchema(
            lambda table: merged[table] if table in merged else read_silver(table)
        )


class DailyMerge:
    """Maintains the merged tables and monthly totals on top of a warehouse's bronze layer.

    State is stored per full load, so the first merge after a new full load starts from that load.
    Rows streamed into bronze since then are picked up by the next merge.
    """

    def __init__(self, warehouse: Warehouse):
        latest_versions = [
            warehouse.bronze.log(table).latest() for table in schemas.DELTAS
        ]
        load_id = "-".join(
            str(version.load if version else 0) for version in latest_versions
        )
        folder = f"{warehouse.root}/merged/load-{load_id}"
        self.warehouse = warehouse
        self.tables = MergedTables(warehouse.spark, folder)
        self.totals = MonthlyTotals(warehouse.spark, f"{folder}/monthly_totals")

    def run(self, read_extract: TableReader, load_time: datetime) -> DataFrame:
        """Merge daily extracts, writing only changes, and return the restated monthly totals."""
        self._follow_bronze(load_time)
        self.totals.refresh(self.tables.sales)
        base_version = self.totals.log.number
        self.tables.merge(read_extract, load_time)
        self.totals.refresh(self.tables.sales)
        return self.totals.restatements(since=base_version)

    def publish(self, load_time: datetime) -> None:
        """Refresh the silver CRM tables, and therefore the gold views, from the merged tables."""
        self._follow_bronze(load_time)
        silver = self.warehouse.silver
        silver.declare(*schemas.DELTAS)
        for name, table in self.tables.by_name.items():
            silver.replace(
                name, add_load_time(table.read(), schemas.LOAD_TIME_COLUMN, load_time)
            )

    def star(self) -> StarSchema:
        """Return the warehouse's star schema with all merged data, published or not."""
        base_star = self.warehouse.star()
        return self.tables.star(base_star.silver) if self.tables.seeded else base_star

    def _follow_bronze(self, load_time: datetime) -> None:
        """Ingest new bronze versions; a table's ``progress`` is the last version it ingested."""
        bronze = self.warehouse.bronze
        for name, table in self.tables.by_name.items():
            bronze_log = bronze.log(name)
            latest_version = bronze_log.number
            if table.log.number:
                newer_versions = bronze_log.versions(table.log.progress, latest_version)
                pending = [
                    version
                    for version in newer_versions
                    if version.kind is VersionKind.APPEND
                ]
            else:
                pending = [
                    version
                    for versions in bronze_log.in_use(latest_version)
                    for version in versions
                ]
            if pending or not table.log.number:
                self.tables.add(
                    name, bronze.rows_in(name, pending), load_time, latest_version
                )
