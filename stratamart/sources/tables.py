"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from stratamart.operators.dedupe import rows_with_max_per_key
from stratamart.operators.joins import join_on, bloom_filter_join
from stratamart.operators.rows import union_by_name
from stratamart.schemas import layout
from stratamart.sources import files
from stratamart.sources.versions import VersionKind, Version, VersionLog

MAX_PENDING_UPSERTS = 8
COMPACTION_SHARE = 0.1
# Below this size, shuffling the whole table is faster than pre-filtering it with a Bloom filter.
SCREENED_FROM_BYTES = 4 << 20


class StoredTable:
    """Base class for versioned tables. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = layout(schema)
        self.log = VersionLog(spark, path)

    def replace(self, rows: DataFrame, progress: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._publish(rows.to(self.schema), VersionKind.FULL, progress)

    def _publish(
        self, rows: DataFrame, kind: VersionKind, progress: int | None = None
    ) -> None:
        with self.log.publishing(kind, progress) as folder:
            rows.write.parquet(folder)

    def _scan(
        self, versions: Sequence[Version], schema: StructType | None = None
    ) -> DataFrame:
        return read_folders(
            self.spark, schema or self.schema, [v.folder for v in versions]
        )


class AppendTable(StoredTable):
    """A table that supports full overwrites and appends."""

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the result."""
        base, appends = self.log.in_use()
        return self._scan(base + appends)

    def append(self, rows: DataFrame, progress: int | None = None) -> None:
        """Append ``rows`` to the table."""
        self._publish(rows.to(self.schema), VersionKind.APPEND, progress)


class UpsertTable(StoredTable):
    """A merge-on-read table where new rows replace all rows with the same ``key`` (null-safe).

    An upsert writes only the changed rows, and readers apply it with an anti join. Accumulated
    upserts are squashed into one version, and the full table is rewritten only once they reach
    ``COMPACTION_SHARE`` of the base snapshot's size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Column):
        super().__init__(spark, path, schema)
        self.key = key
        self._change_schema = layout(schema, _deleted=BooleanType())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        base, upserts = self.log.in_use(version)
        if not upserts:
            return self._scan(base)
        changes_df = self._net_changes(upserts)
        unchanged_df = self._by_key(self._scan(base), changes_df, "left_anti", base)
        return unchanged_df.unionByName(_drop_tombstones(changes_df))

    def matching(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``."""
        base, _ = self.log.in_use(version)
        return self._by_key(self.read(version), rows, "left_semi", base)

    def upsert(
        self,
        rows: DataFrame,
        progress: int | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Upsert ``rows`` by key. Rows matching ``delete_if`` act as tombstones for their key."""
        is_deleted = F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        changes_df = rows.withColumn("_deleted", is_deleted).to(self._change_schema)
        if self.log.number == 0:
            self.replace(_drop_tombstones(changes_df), progress)
        else:
            self._publish(changes_df, VersionKind.UPSERT, progress)
            self._tidy()

    def changes_between(
        self, start_version: int, end_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added between two versions."""
        versions = self.log.versions(start_version, end_version)
        if any(version.kind is VersionKind.FULL for version in versions):
            return self.read(start_version), self.read(end_version)
        changes_df = self._net_changes(
            [version for version in versions if version.kind is VersionKind.UPSERT]
        )
        return self.matching(changes_df, start_version), _drop_tombstones(changes_df)

    def compact(self) -> None:
        """Rewrite the table with all upserts applied, so that a read becomes a plain scan."""
        self._publish(self.read(), VersionKind.COMPACTED)

    def _tidy(self) -> None:
        base, upserts = self.log.in_use()
        if len(upserts) < MAX_PENDING_UPSERTS:
            return
        if self._size(upserts) >= COMPACTION_SHARE * self._size(base):
            self.compact()
        else:
            self._publish(self._net_changes(upserts), VersionKind.SQUASHED)

    def _net_changes(self, upserts: Sequence[Version]) -> DataFrame:
        """Return each key's rows from the latest upsert containing that key."""
        if len(upserts) <= 1:
            return self._scan(upserts, self._change_schema)
        changes_df = union_by_name(
            self._scan([version], self._change_schema).withColumn(
                "_version", F.lit(version.number)
            )
            for version in upserts
        ).withColumn("_key", self.key)
        return rows_with_max_per_key(changes_df, ["_key"], "_version").drop(
            "_key", "_version"
        )

    def _by_key(
        self, rows: DataFrame, other_df: DataFrame, how: str, base: Sequence[Version]
    ) -> DataFrame:
        keys_df = other_df.select(self.key.alias("_key")).distinct()
        keyed_df = rows.withColumn("_key", self.key)
        if self._size(base) < SCREENED_FROM_BYTES:
            return join_on(keyed_df, keys_df, ["_key"], how).drop("_key")
        return bloom_filter_join(keyed_df, keys_df, "_key", how).drop("_key")

    def _size(self, versions: Sequence[Version]) -> int:
        return sum(
            files.size_in_bytes(self.spark, version.folder) for version in versions
        )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = AppendTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def store_once(rows: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path``, initializing it from ``rows`` if it has never been written."""
    table = AppendTable(rows.sparkSession, path, rows.schema)
    return table.read() if table.log.number else store(rows, path)


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(*columns).limit(0)
    return spark.read.schema(schema).parquet(*folders)


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~F.col("_deleted")).drop("_deleted")
