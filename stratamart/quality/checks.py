"""Standard data quality checks and profiles for the bronze tables. Source data is never modified."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators import profiling
from stratamart.operators.history import add_end_dates
from stratamart.operators.joins import Lookup, enrich
from stratamart.operators.rows import labelled, union_by_name
from stratamart.plans import cleaning
from stratamart.schemas import BRONZE, CUSTOMERS, DEMOGRAPHICS, PRODUCTS
from stratamart.sources.parquet import TableReader
from stratamart.sources.tables import store

# Maximum string length that the source systems declare but do not enforce.
DECLARED_TEXT_WIDTH = 50

CODE_COLUMNS = {
    (CUSTOMERS, "cst_marital_status"): cleaning.MARITAL_STATUSES,
    (CUSTOMERS, "cst_gndr"): cleaning.CRM_GENDERS,
    (PRODUCTS, "prd_line"): cleaning.PRODUCT_LINES,
    (DEMOGRAPHICS, "gen"): cleaning.ERP_GENDERS,
}


@dataclass(frozen=True)
class Check:
    """A column-level data quality check and the (table, column) pairs it applies to."""

    find: Callable[[DataFrame, str], DataFrame]
    targets: Sequence[tuple[str, str]]

    def run(self, read_bronze: TableReader) -> DataFrame:
        """Return the findings for all targets, tagged with ``table_name`` and ``column_name``."""
        return union_by_name(
            labelled(
                self.find(read_bronze(table), column),
                table_name=table,
                column_name=column,
            )
            for table, column in self.targets
        )


def build_standard_checks(today: date) -> dict[str, Check]:
    """Build the checks to run on every load, keyed by name."""
    return {
        "key_violations": Check(
            profiling.key_violations,
            [(CUSTOMERS, "cst_id"), (PRODUCTS, "prd_id"), (DEMOGRAPHICS, "cid")],
        ),
        "untrimmed_values": Check(
            profiling.untrimmed_values,
            [(CUSTOMERS, "cst_firstname"), (PRODUCTS, "prd_nm")],
        ),
        "distinct_values": Check(profiling.distinct_values, list(CODE_COLUMNS)),
        "nonpositive_values": Check(
            profiling.nonpositive_values, [(PRODUCTS, "prd_cost")]
        ),
        "prefixed_values": Check(
            partial(profiling.prefixed_values, prefix=cleaning.ERP_ID_PREFIX),
            [(DEMOGRAPHICS, "cid")],
        ),
        "future_dates": Check(
            partial(profiling.future_dates, today=today), [(DEMOGRAPHICS, "bdate")]
        ),
    }


def run_checks(read_bronze: TableReader, findings_path: str, today: date) -> DataFrame:
    """Run the standard checks, write the findings to one table and return counts per check and column."""
    checks = build_standard_checks(today)
    result_dfs = [
        labelled(check.run(read_bronze), check_name=name)
        for name, check in checks.items()
    ]
    union_allow_missing = partial(DataFrame.unionByName, allowMissingColumns=True)
    findings_df = store(
        reduce(union_allow_missing, result_dfs).hint("rebalance"), findings_path
    )

    key_cols = ["check_name", "table_name", "column_name"]
    targets = [
        [name, *target] for name, check in checks.items() for target in check.targets
    ]
    row_counts_df = union_by_name(
        read_bronze(table)
        .agg(F.count("*").alias("table_rows"))
        .withColumn("target", F.explode(F.lit([t for t in targets if t[1] == table])))
        for table in dict.fromkeys(table for _, table, _ in targets)
    ).select(
        *[F.col("target")[i].alias(name) for i, name in enumerate(key_cols)],
        "table_rows",
    )
    return row_counts_df.join(
        findings_df.groupBy(*key_cols).count(), key_cols, "left"
    ).select(*key_cols, F.coalesce("count", F.lit(0)).alias("findings"), "table_rows")


def preview_decoding(read_bronze: TableReader) -> DataFrame:
    """Return each raw code with its decoded label and row count."""
    return union_by_name(
        labelled(
            profiling.decode_preview(read_bronze(table), column, labels),
            column_name=column,
        )
        for (table, column), labels in CODE_COLUMNS.items()
    )


def preview_validity(products_df: DataFrame) -> DataFrame:
    """Return each raw product version's original end date and the one derived during cleaning."""
    tiebreakers = [*cleaning.VERSION_TIEBREAKERS, "prd_end_dt"]
    return add_end_dates(
        products_df, ["prd_key"], "prd_start_dt", "new_end_dt", tiebreakers
    ).select(
        "prd_id",
        "prd_key",
        "prd_start_dt",
        F.col("prd_end_dt").alias("old_end_dt"),
        "new_end_dt",
    )


def join_on_key_part(
    products_df: DataFrame, key_part: str, other_df: DataFrame, other_key: str
) -> DataFrame:
    """Inner join raw product versions to ``other_df`` on one part of the composite product key.

    ``key_part`` is 'cat_id' for the category ID or 'prd_key' for the product number.
    """
    split_df = cleaning.split_product_key(
        products_df.withColumn("_raw_key", F.col("prd_key"))
    )
    joined_df = enrich(
        split_df, Lookup(other_df, key_part, other_key, other_df.columns), how="inner"
    )
    return joined_df.withColumn("prd_key", F.col("_raw_key")).select(
        *products_df.columns, *other_df.columns
    )


def profile_all_tables(
    read_bronze: TableReader, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile all six bronze tables and union the results, tagged with ``table_name``."""
    return union_by_name(
        labelled(profile_fn(read_bronze(table)), table_name=table) for table in BRONZE
    )
