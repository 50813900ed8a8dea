"""Aggregate tables maintained incrementally by applying deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratamart.functions.numbers import total
from stratamart.schemas import BIGINT, layout
from stratamart.sources.tables import UpsertTable


class TotalsTable(UpsertTable):
    """Sums of integer ``measures`` per group. The first measure is the group's row count."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_schema: StructType,
        measures: Sequence[str],
    ):
        schema = layout(group_schema, **dict.fromkeys(measures, BIGINT))
        super().__init__(spark, path, schema, F.struct(*group_schema.names))
        self.group = group_schema.names
        self.measures = measures

    def add(self, deltas: DataFrame, progress: int) -> None:
        """Add ``deltas`` to the stored totals and delete groups whose row count reaches zero.

        ``deltas`` has the table's columns, and ``progress`` is the source offset it covers up to.
        Addition is not idempotent, so a call at or below the committed offset is ignored.
        """
        if progress <= self.log.progress:
            return
        sums = self._summed(deltas)
        is_empty = F.col(self.measures[0]) == 0
        if not self.log.number:
            self.upsert(sums, progress, delete_if=is_empty)
            return
        # The sums are read twice. Cache them, as materializing would leave data behind per batch.
        sums.persist()
        try:
            self.upsert(
                self._summed(self.matching(sums).unionByName(sums)), progress, is_empty
            )
        finally:
            sums.unpersist()

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.group).agg(
            *[total(name).alias(name) for name in self.measures]
        )
