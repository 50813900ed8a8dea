"""Tables and views registered in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratamart.operators.rows import union_by_name
from stratamart.sources import csv_extracts, files
from stratamart.sources.csv_extracts import ACCEPTED, REJECTED, VERDICTS, read_parsed
from stratamart.sources.tables import COMPACTION_SHARE
from stratamart.sources.versions import VersionKind, Version, VersionLog

MAX_PENDING_APPENDS = 64

# Every refresh retains a full copy of the table, so use a codec with a high compression ratio.
COMPRESSION = "zstd"


class RowCounts(NamedTuple):
    """The number of rows written and lines rejected by a refresh."""

    stored: int
    rejected: int = 0


class Layer:
    """A database of typed tables that are updated by full refresh.

    A refresh writes a new version and then points the catalog at it. Readers never see a truncated
    or partially written table, and a failed refresh leaves the existing data in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schemas: Mapping[str, StructType],
    ):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.schemas = schemas
        self._logs: dict[str, VersionLog] = {}

    def declare(self, *tables: str) -> None:
        """Register the database and the given tables (default: all) in the catalog.

        A catalog entry with a different schema is dropped and recreated. Stored data is preserved.
        """
        database = f"`{self.name}` LOCATION {_quote_sql_string(self.folder)}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for table in tables or self.schemas:
            self._point_at_latest(table)

    def recreate(self, schemas: Mapping[str, StructType]) -> None:
        """Drop all tables and create empty ones with the given schemas."""
        for table in {*self.schemas, *schemas}:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")
        self.schemas = schemas
        for table in schemas:
            with self.log(table).publishing() as folder:
                self._complete(folder)
        self.declare()

    def read(self, table: str) -> DataFrame:
        """Read a declared table from the catalog."""
        return self.spark.table(self.full_name(table))

    def replace(self, table: str, rows: DataFrame) -> RowCounts:
        """Overwrite a declared table with ``rows``."""
        return self._write(table, rows, VersionKind.FULL)

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a catalog view that is visible to all sessions."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {query}")

    def expose(
        self,
        view: str,
        version: Version,
        schema: StructType,
        partition_col: str | None = None,
    ) -> None:
        """Register a version's ``view`` subfolder as an external table and point the view at it."""
        table = self.full_name(f"{view}_v{version.number}_{version.folder[-8:]}")
        folder = f"{version.folder}/{view}"
        partition_clause = (
            f"PARTITIONED BY (`{partition_col}`)" if partition_col else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {_quote_sql_string(folder)}"
        )
        if partition_col:
            self.spark.catalog.recoverPartitions(table)
        self.create_view(view, f"SELECT * FROM {table}")

    def log(self, table: str) -> VersionLog:
        """Return the table's version log."""
        return self._logs.setdefault(
            table, VersionLog(self.spark, f"{self.folder}/{table}")
        )

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.name}`.`{table}`"

    def _write(self, table: str, rows: DataFrame, kind: VersionKind) -> RowCounts:
        observation = Observation()
        observed_df = rows.to(self.schemas[table]).observe(
            observation, F.count("*").alias("stored")
        )
        with self._refreshing(table, kind) as folder:
            observed_df.write.parquet(
                self._rows_folder(folder), compression=COMPRESSION
            )
        return RowCounts(**observation.get)

    @contextmanager
    def _refreshing(
        self, table: str, kind: VersionKind, progress: int | None = None
    ) -> Iterator[str]:
        with self.log(table).publishing(kind, progress) as folder:
            yield folder
            self._complete(folder)
        self._point_at_latest(table)

    def _point_at_latest(self, table: str) -> None:
        name = self.full_name(table)
        schema = self.schemas[table]
        location = _quote_sql_string(self._location(table))
        if self.spark.catalog.tableExists(name):
            catalog_columns = [
                row[:2] for row in self.spark.sql(f"DESCRIBE TABLE {name}").collect()
            ]
            if catalog_columns == [
                (field.name, field.dataType.simpleString()) for field in schema
            ]:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )

    def _location(self, table: str) -> str:
        """Return the table's data folder, or a glob pattern if appends span several folders."""
        parent = f"{self.folder}/{table}"
        folders = self._folders_in_use(table)
        if len(folders) > 1:
            names = ",".join(folder.removeprefix(f"{parent}/") for folder in folders)
            return self._rows_folder(f"{files.escape_glob(parent)}/{{{names}}}")
        if folders:
            return self._rows_folder(folders[0])
        return files.make_folder(self.spark, f"{parent}/empty")

    def _folders_in_use(self, table: str) -> list[str]:
        return [
            version.folder
            for versions in self.log(table).in_use()
            for version in versions
        ]

    def _rows_folder(self, version_folder: str) -> str:
        return version_folder

    def _complete(self, version_folder: str) -> None:
        """Create the folders that readers expect, even if nothing was written to them."""
        files.make_folder(self.spark, version_folder)


class LandingLayer(Layer):
    """A layer that supports full loads and incremental appends, and quarantines rejected lines."""

    def load(self, table: str, path: str) -> RowCounts:
        """Overwrite the table with the CSV file, or folder of CSV files, at ``path``."""
        observation = Observation()
        lines_df = csv_extracts.read_lines(self.spark, path)
        parsed_df = csv_extracts.parse_lines(lines_df, self.schemas[table]).observe(
            observation,
            F.count_if(F.col("verdict") == ACCEPTED).alias("stored"),
            F.count_if(F.col("verdict") == REJECTED).alias("rejected"),
        )
        with self._refreshing(table, VersionKind.FULL) as folder:
            csv_extracts.write_parsed(parsed_df, folder)
        return RowCounts(**observation.get)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append typed rows to a declared table."""
        self._write(table, rows, VersionKind.APPEND)
        self._tidy(table)

    def append_lines(self, table: str, lines_df: DataFrame, progress: int) -> None:
        """Parse and append a ``csv_extracts.stream_lines`` batch, quarantining invalid lines."""
        parsed_df = csv_extracts.parse_lines(
            csv_extracts.number_lines(lines_df), self.schemas[table]
        )
        with self._refreshing(table, VersionKind.APPEND, progress) as folder:
            csv_extracts.write_parsed(parsed_df, folder)
        self._tidy(table)

    def rows_in(self, table: str, versions: Sequence[Version]) -> DataFrame:
        """Read the accepted rows from the given versions of a table."""
        schema = self.schemas[table]
        folders = [version.folder for version in versions]
        return read_parsed(self.spark, folders, ACCEPTED, schema).select(*schema.names)

    def quarantine(self, table: str) -> DataFrame:
        """Return lines rejected by or since the last full load, with their position and reason."""
        return csv_extracts.read_rejected_lines(self.spark, self._folders_in_use(table))

    def _tidy(self, table: str) -> None:
        """Compact accumulated appends, merging them with the base once they are large enough."""
        base, appends = (
            [v.folder for v in versions] for versions in self.log(table).in_use()
        )
        if len(appends) < MAX_PENDING_APPENDS:
            return
        sizes = [
            sum(files.size_in_bytes(self.spark, f) for f in group)
            for group in (base, appends)
        ]
        rewrite_base = sizes[1] >= COMPACTION_SHARE * sizes[0]
        kind, folders = (
            (VersionKind.COMPACTED, base + appends)
            if rewrite_base
            else (VersionKind.SQUASHED, appends)
        )
        parsed_df = union_by_name(
            read_parsed(self.spark, folders, v, self.schemas[table]) for v in VERDICTS
        )
        with self._refreshing(table, kind) as folder:
            csv_extracts.write_parsed(parsed_df, folder)

    def _rows_folder(self, version_folder: str) -> str:
        return csv_extracts.verdict_folder(version_folder, ACCEPTED)

    def _complete(self, version_folder: str) -> None:
        for verdict in VERDICTS:
            files.make_folder(
                self.spark, csv_extracts.verdict_folder(version_folder, verdict)
            )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view without materializing it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
