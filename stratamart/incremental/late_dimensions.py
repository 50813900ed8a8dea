"""Late-arriving dimensions: buffer sales lines until their customer and product records arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.functions.text import normalize_key
from stratamart.operators.joins import Lookup, enrich, flag_key_exists
from stratamart.plans.cleaning import split_product_key
from stratamart.schemas import CLEANED, DATE, SALES, TEXT, layout
from stratamart.sources import files
from stratamart.sources.tables import read_folders
from stratamart.sources.versions import VersionKind, Version, VersionLog

KNOWN = "known"
RESOLVED = "resolved"
MISSING = "missing"

# Maps each state column to its join keys: (sales foreign key, dimension key).
_DIMENSION_JOIN_KEYS = {
    "customer_state": ("sls_cust_id", "cst_id"),
    "product_state": ("sls_prd_key", "prd_key"),
}
_SCHEMA = layout(
    CLEANED[SALES], customer_state=TEXT, product_state=TEXT, last_arrival=DATE
)
_WAITING, _RELEASED = "waiting", "released"


class LateDimensionBuffer:
    """Stores cleaned sales lines waiting for a customer or product, and those already released.

    Each run commits its released and waiting lines atomically, so an interrupted run never loses
    a line or releases it twice. Released lines are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = VersionLog(spark, path)

    def hold(
        self, sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
    ) -> None:
        """Reset the buffer to the sales lines missing a raw customer or product record."""
        for state_col, dim_df in zip(
            _DIMENSION_JOIN_KEYS, (customers_df, split_product_key(products_df))
        ):
            sales_key, dim_key = _DIMENSION_JOIN_KEYS[state_col]
            sales_df = flag_key_exists(sales_df, sales_key, dim_df, dim_key, state_col)
        states = {
            state_col: F.when(F.col(state_col), KNOWN).otherwise(MISSING)
            for state_col in _DIMENSION_JOIN_KEYS
        }
        unmatched_df = sales_df.filter(~F.least(*_DIMENSION_JOIN_KEYS))
        self._publish(
            unmatched_df.withColumns({**states, "last_arrival": F.lit(None)}),
            VersionKind.FULL,
        )

    def resolve(
        self, customer_delta_df: DataFrame, product_delta_df: DataFrame
    ) -> None:
        """Release waiting lines whose missing keys all appear in the given daily extracts."""
        sales_df = self.waiting()
        for state_col, dim_df in zip(
            _DIMENSION_JOIN_KEYS,
            (customer_delta_df, split_product_key(product_delta_df)),
        ):
            sales_df = _apply_arrivals(sales_df, state_col, dim_df)
        self._publish(sales_df, VersionKind.APPEND)

    def waiting(self) -> DataFrame:
        """Return the sales lines that are still missing a customer or product."""
        return self._read(self.log.versions()[-1:], _WAITING)

    def released(self) -> DataFrame:
        """Return fully resolved sales lines with the date their last missing key arrived."""
        _, incremental_versions = self.log.in_use()
        return self._read(incremental_versions, _RELEASED).withColumnRenamed(
            "last_arrival", "resolved_on"
        )

    def _publish(self, sales_df: DataFrame, kind: VersionKind) -> None:
        outcome = F.when(
            F.array_contains(F.array(*_DIMENSION_JOIN_KEYS), MISSING), _WAITING
        ).otherwise(_RELEASED)
        with self.log.publishing(kind) as folder:
            output_df = sales_df.to(_SCHEMA).withColumn("outcome", outcome)
            files.write_partitioned(output_df, folder, "outcome", (_WAITING, _RELEASED))

    def _read(self, versions: Sequence[Version], outcome: str) -> DataFrame:
        folders = [
            files.partition_folder(version.folder, "outcome", outcome)
            for version in versions
        ]
        return read_folders(self.spark, _SCHEMA, folders)


def _apply_arrivals(
    sales_df: DataFrame, state_col: str, dim_df: DataFrame
) -> DataFrame:
    sales_key, dim_key = _DIMENSION_JOIN_KEYS[state_col]
    arrivals_df = dim_df.groupBy(normalize_key(dim_df, dim_key).alias(dim_key)).agg(
        F.min("extract_date").alias("arrival")
    )
    resolved_date = F.when(F.col(state_col) == MISSING, F.col("arrival"))
    updates = {
        state_col: F.when(resolved_date.isNotNull(), RESOLVED).otherwise(
            F.col(state_col)
        ),
        "last_arrival": F.greatest("last_arrival", resolved_date),
    }
    enriched_df = enrich(sales_df, Lookup(arrivals_df, sales_key, dim_key, ["arrival"]))
    return enriched_df.withColumns(updates).drop("arrival")
