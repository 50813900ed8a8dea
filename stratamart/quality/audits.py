"""Row-level audits of records that cleaning drops, modifies or cannot repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions.dates import has_eight_digits, int_date
from stratamart.functions.numbers import repaired_amount, repair_price
from stratamart.functions.text import normalize_text_key
from stratamart.operators.dedupe import duplicates_per_key, newest_first
from stratamart.operators.joins import join_on
from stratamart.operators.rows import drop_null_keys
from stratamart.plans.cleaning import (
    CUSTOMER_TIEBREAKERS,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
)


def dropped_customer_records(customers_df: DataFrame) -> DataFrame:
    """Return raw customer records excluded from silver, with the reason and the retained record's date."""
    valid_df = drop_null_keys(customers_df, ["cst_id"])
    duplicates_df = duplicates_per_key(
        valid_df, ["cst_id"], newest_first("cst_create_date", CUSTOMER_TIEBREAKERS)
    )
    latest_dates_df = valid_df.groupBy("cst_id").agg(
        F.max("cst_create_date").alias("kept_create_date")
    )
    is_tie = F.col("cst_create_date").eqNullSafe(F.col("kept_create_date"))
    superseded_df = join_on(duplicates_df, latest_dates_df, ["cst_id"], "left").select(
        *customers_df.columns,
        F.when(is_tie, "tie").otherwise("older").alias("reason"),
        "kept_create_date",
    )
    null_id_df = customers_df.filter(F.isnull("cst_id")).withColumn(
        "reason", F.lit("null_id")
    )
    return superseded_df.unionByName(null_id_df, allowMissingColumns=True)


def needs_repair() -> Column:
    """Return a predicate that is true when cleaning changes a raw sales line's amount or price."""
    amount_unchanged = repaired_amount(*SALES_MEASURE_COLUMNS).eqNullSafe(
        F.col("sls_sales")
    )
    return ~(
        amount_unchanged
        & repair_price(*SALES_MEASURE_COLUMNS).eqNullSafe(F.col("sls_price"))
    )


def audit_sales_repairs(sales_df: DataFrame) -> DataFrame:
    """Return raw and repaired values for sales lines that cleaning changes or leaves inconsistent."""
    amount = repaired_amount(*SALES_MEASURE_COLUMNS)
    price = repair_price(*SALES_MEASURE_COLUMNS)
    is_consistent = F.coalesce(amount == F.col("sls_quantity") * price, F.lit(False))
    return sales_df.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_quantity",
        F.col("sls_sales").alias("raw_sales"),
        F.col("sls_price").alias("raw_price"),
        amount.alias("new_sales"),
        price.alias("new_price"),
        needs_repair().alias("changed"),
        is_consistent.alias("consistent"),
    ).filter(F.col("changed") | ~F.col("consistent"))


def sales_date_violations(sales_df: DataFrame) -> DataFrame:
    """Return one row per raw sales date that is missing, malformed, invalid or before the order date."""

    def validate_date(column: str) -> Column:
        raw_value = F.col(column)
        parsed_date = F.col(f"_{column}")
        violation = (
            F.when(raw_value.isNull() | (raw_value == 0), "missing")
            .when(~has_eight_digits(raw_value), "malformed")
            .when(parsed_date.isNull(), "impossible")
            .when(parsed_date < F.col("_sls_order_dt"), "before_order")
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            raw_value.alias("raw_value"),
            violation.alias("fault"),
        )

    return (
        sales_df.withColumns(
            {f"_{column}": int_date(column) for column in SALES_DATE_COLUMNS}
        )
        .select(
            "sls_ord_num",
            "sls_prd_key",
            F.inline(F.array(*map(validate_date, SALES_DATE_COLUMNS))),
        )
        .filter(F.isnotnull("fault"))
    )


def repeated_sales_lines(sales_df: DataFrame) -> DataFrame:
    """Return duplicate (order, product) pairs with their total and distinct line counts."""
    key_aliases = {"sls_ord_num": "order_number", "sls_prd_key": "product_number"}
    non_key_values = F.struct(
        *[column for column in sales_df.columns if column not in key_aliases]
    )
    return (
        drop_null_keys(sales_df, list(key_aliases))
        .groupBy(
            *[
                normalize_text_key(column).alias(alias)
                for column, alias in key_aliases.items()
            ]
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(non_key_values).alias("distinct_lines"),
        )
        .filter(F.col("line_count") > 1)
    )
