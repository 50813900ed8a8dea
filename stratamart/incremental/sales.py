"""Incrementally maintained sales table and its monthly aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.functions.dates import month_start
from stratamart.functions.numbers import total
from stratamart.functions.text import normalize_text_key
from stratamart.incremental.totals import TotalsTable
from stratamart.operators.dedupe import rows_with_max_per_key
from stratamart.operators.rows import drop_null_keys
from stratamart.plans.cleaning import clean_sales
from stratamart.schemas import CLEANED, DATE, SALES, SALES_DELTA, SOURCES, TEXT, layout
from stratamart.sources.tables import UpsertTable


class SalesTable(UpsertTable):
    """Cleaned sales lines, upserted by order number. A merge writes only the incoming lines."""

    def __init__(self, spark: SparkSession, path: str):
        schema = layout(CLEANED[SALES], extract_date=DATE)
        super().__init__(
            spark, f"{path}/lines", schema, normalize_text_key("sls_ord_num")
        )
        self.quarantine = UpsertTable(
            spark, f"{path}/quarantine", SOURCES[SALES_DELTA], F.col("extract_date")
        )

    def load(self, raw_lines: DataFrame) -> None:
        """Clean the raw lines of a full extract and overwrite the table with them."""
        self.replace(_clean_with_null_extract_date(raw_lines))

    def add(self, raw_lines: DataFrame, progress: int | None = None) -> None:
        """Clean and add full-extract lines, skipping orders superseded by a daily extract."""
        updates = _clean_with_null_extract_date(raw_lines)
        if self.log.number:
            combined = (
                self.matching(updates)
                .unionByName(updates)
                .withColumn("order", self.key)
            )
            updates = rows_with_max_per_key(combined, ["order"], "extract_date")
        self.upsert(updates, progress)

    def merge(self, extracts: DataFrame) -> None:
        """Upsert complete daily extracts, taking each order's lines from its latest extract.

        Orders already stored from a later extract are unchanged. Lines without an order number are
        quarantined, because they have no merge key and would be duplicated on a rerun.
        """
        has_order_number = F.isnotnull("sls_ord_num")
        self.quarantine.upsert(extracts.filter(~has_order_number).hint("rebalance"))
        source = extracts.filter(has_order_number).withColumn("offered", F.lit(True))
        target = drop_null_keys(
            self.read().select("sls_ord_num", "extract_date"), ["extract_date"]
        )
        combined = source.unionByName(target, allowMissingColumns=True).withColumn(
            "order", self.key
        )
        latest = rows_with_max_per_key(combined, ["order"], "extract_date").filter(
            F.col("offered")
        )
        self.upsert(clean_sales(latest))


class MonthlyTotals(TotalsTable):
    """Line count and revenue per order month and product, for one ``SalesTable``."""

    def __init__(self, spark: SparkSession, path: str):
        group_schema = layout(order_month=DATE, product_number=TEXT)
        super().__init__(spark, path, group_schema, ["lines", "amount"])

    def refresh(self, sales: SalesTable) -> None:
        """Apply the sales table's deletes and inserts since the last refresh."""
        sales_version = sales.log.number
        removed, added = sales.changes_between(max(self.log.progress, 0), sales_version)
        self.add(
            _to_signed_deltas(removed, -1).union(_to_signed_deltas(added, 1)),
            sales_version,
        )

    def restatements(self, since: int) -> DataFrame:
        """Return the old and new values of totals that differ from version ``since``."""
        before, after = self.changes_between(since, self.log.number)
        old_cols = ["old_lines", "old_amount"]
        new_cols = ["new_lines", "new_amount"]
        return (
            before.toDF(*self.group, *old_cols)
            .unionByName(after.toDF(*self.group, *new_cols), allowMissingColumns=True)
            .groupBy(*self.group)
            .agg(*[total(name).alias(name) for name in old_cols + new_cols])
            .filter(F.array(*old_cols) != F.array(*new_cols))
        )


def _clean_with_null_extract_date(raw_lines: DataFrame) -> DataFrame:
    return clean_sales(raw_lines).withColumn("extract_date", F.lit(None).cast(DATE))


def _to_signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
    return lines.select(
        month_start("sls_order_dt").alias("order_month"),
        normalize_text_key("sls_prd_key").alias("product_number"),
        F.lit(sign).alias("lines"),
        (F.col("sls_sales") * sign).alias("amount"),
    )
