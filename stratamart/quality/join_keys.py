"""Discover candidate join keys by measuring value overlap between columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from stratamart.functions.text import is_string_column, normalize_text_key
from stratamart.operators.rows import union_by_name


def shared_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return overlap metrics for cross-table pairs of string or integer columns that share a value.

    ``matched_rows`` counts the ``from`` rows that have a match, and ``to_unique`` is true when the
    ``to`` column has no duplicates, so a join would not fan out. To avoid pairwise joins, each table
    is scanned once and grouped by value to collect the short list of columns containing each value.
    """
    candidate_cols = [
        (table, field.name)
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, (StringType, IntegralType))
    ]

    def build_value_struct(index: int) -> Column:
        table, column = candidate_cols[index]
        text_value = F.lit(None).cast("string")
        int_value = F.col(column)
        if is_string_column(tables[table], column):
            text_value = normalize_text_key(column)
            int_value = F.lit(None)
        fields = {
            "column": F.lit(index),
            "text": text_value,
            "integer": int_value.cast("bigint"),
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def unpivot_table(table: str) -> DataFrame:
        structs = [
            build_value_struct(index)
            for index, (name, _) in enumerate(candidate_cols)
            if name == table
        ]
        return tables[table].select(F.inline(F.array(*structs)))

    overlap_df = (
        union_by_name(map(unpivot_table, dict(candidate_cols)))
        .filter(F.isnotnull("text") | F.isnotnull("integer"))
        .groupBy("text", "integer", "column")
        .count()
        .groupBy("text", "integer")
        .agg(F.collect_list(F.struct("column", "count")).alias("holders"))
        .select(
            F.inline("holders").alias("from", "rows"),
            F.col("holders.column").alias("others"),
        )
        .select("from", "rows", F.explode("others").alias("to"))
        .groupBy("from", "to")
        .agg(F.count("*").alias("shared_values"), F.sum("rows").alias("matched_rows"))
    )

    # Each column's self-pair contains its totals. These windows process only one row per column pair.
    def get_column_total(side: str, metric: str) -> Column:
        self_pair_value = F.when(F.col("from") == F.col("to"), F.col(metric))
        return F.max(self_pair_value).over(Window.partitionBy(side))

    name_cols = [
        F.get(F.lit(list(names)), side).alias(f"{side}_{suffix}")
        for side in ("from", "to")
        for suffix, names in zip(("table", "column"), zip(*candidate_cols))
    ]
    return overlap_df.select(
        *name_cols,
        get_column_total("from", "shared_values").alias("from_values"),
        get_column_total("to", "shared_values").alias("to_values"),
        "shared_values",
        "matched_rows",
        (
            get_column_total("to", "shared_values")
            == get_column_total("to", "matched_rows")
        ).alias("to_unique"),
    ).filter(F.col("from_table") != F.col("to_table"))
