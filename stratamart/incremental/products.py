"""The stored product history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.functions.text import normalize_text_key
from stratamart.operators.joins import join_on
from stratamart.plans.cleaning import clean_products
from stratamart.schemas import BRONZE, CLEANED, PRODUCTS, layout
from stratamart.sources.tables import UpsertTable

_RAW_COLUMNS = BRONZE[PRODUCTS].names


class ProductHistory(UpsertTable):
    """Cleaned product versions whose end dates stay correct when versions arrive out of order.

    Each row also stores its raw record, because cleaning discards information needed to break ties
    and detect redelivered rows. An update rewrites only the histories of the affected products.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = layout(CLEANED[PRODUCTS], raw=BRONZE[PRODUCTS])
        super().__init__(spark, path, schema, normalize_text_key("raw.prd_key"))

    def versions(self) -> DataFrame:
        """Return the cleaned product versions."""
        return self.read().drop("raw")

    def add(self, raw_df: DataFrame, progress: int | None = None) -> None:
        """Add raw product versions, keeping exact duplicates."""
        incoming_df = _pack_raw_columns(raw_df)
        self._rebuild(
            self.matching(incoming_df).select("raw").union(incoming_df), progress
        )

    def merge(self, raw_df: DataFrame) -> None:
        """Deduplicate raw product versions and add those not already stored."""
        incoming_df = _pack_raw_columns(raw_df).distinct()
        stored_df = self.matching(incoming_df).select("raw")
        self._rebuild(
            stored_df.union(
                join_on(incoming_df, stored_df.distinct(), ["raw"], "left_anti")
            )
        )

    def _rebuild(self, history_df: DataFrame, progress: int | None = None) -> None:
        self.upsert(clean_products(history_df.select("raw.*", "raw")), progress)


def _pack_raw_columns(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(F.struct(*_RAW_COLUMNS).alias("raw"))
