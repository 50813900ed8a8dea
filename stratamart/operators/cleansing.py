"""Row-level cleaning rules. Each is a projection, so any chain of them runs in one stage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions import dates, numbers, text
from stratamart.functions.text import MISSING


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces from the given columns."""
    return df.withColumns({column: F.trim(column) for column in columns})


def decode_codes(
    df: DataFrame, column: str, labels: Mapping[str, str], default: str = MISSING
) -> DataFrame:
    """Map codes to their labels. Several codes may map to the same label."""
    return df.withColumn(column, text.decode(column, labels, default))


def normalize_aliases(
    df: DataFrame, column: str, aliases: Mapping[str, str], blank: str = MISSING
) -> DataFrame:
    """Map aliases to canonical names and blanks to ``blank``; other values are only trimmed."""
    return df.withColumn(column, text.resolve_alias(column, aliases, blank))


def split_composite_key(
    df: DataFrame, column: str, parts: Mapping[str, tuple[int, int | None]]
) -> DataFrame:
    """Split a composite key into columns, each given as (start, length or None for the rest)."""
    return df.withColumns(
        {
            name: F.substr(
                column, F.lit(start), None if length is None else F.lit(length)
            )
            for name, (start, length) in parts.items()
        }
    )


def replace_separator(
    df: DataFrame, column: str, separator: str, replacement: str
) -> DataFrame:
    """Replace every ``separator`` in an id with ``replacement``."""
    return df.withColumn(
        column, F.replace(column, F.lit(separator), F.lit(replacement))
    )


def remove_separator(df: DataFrame, column: str, separator: str) -> DataFrame:
    """Remove every ``separator`` from an id."""
    return replace_separator(df, column, separator, "")


def strip_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` from an id, ignoring case."""
    return df.withColumn(column, text.without_prefix(column, prefix))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls in each listed column with its default value."""
    return df.withColumns(
        {column: F.coalesce(column, F.lit(value)) for column, value in defaults.items()}
    )


def int_dates(
    df: DataFrame,
    columns: Sequence[str],
    on_impossible: Literal["null", "error"] = "null",
) -> DataFrame:
    """Parse yyyymmdd integers as dates; integers of any other length become null.

    Invalid eight-digit dates, such as 20230230, also become null, or fail the job if
    ``on_impossible`` is 'error'.
    """
    convert = {"null": dates.int_date, "error": _strict_int_date}[on_impossible]
    return df.withColumns({column: convert(column) for column in columns})


def null_future_dates(df: DataFrame, column: str, today: date) -> DataFrame:
    """Set dates after ``today`` to null."""
    return df.withColumn(column, F.when(F.col(column) <= F.lit(today), F.col(column)))


def repair_amount(
    df: DataFrame, amount: str, quantity: str, price: str, out: str
) -> DataFrame:
    """Set ``out`` to a line amount consistent with quantity and price."""
    return df.withColumn(out, numbers.repaired_amount(amount, quantity, price))


def derive_unit_price(
    df: DataFrame, amount: str, quantity: str, price: str, out: str
) -> DataFrame:
    """Set ``out`` to the unit price, deriving missing or non-positive prices from the amount."""
    return df.withColumn(out, numbers.repair_price(amount, quantity, price))


def coalesce_sources(
    df: DataFrame, primary: str, fallback: str, out: str, missing: str = MISSING
) -> DataFrame:
    """Set ``out`` to the primary source's label, or to the fallback's if that is missing."""
    return df.withColumn(out, text.coalesce_labels(primary, fallback, missing=missing))


def add_load_time(df: DataFrame, column: str, load_time: datetime) -> DataFrame:
    """Add a constant load timestamp column."""
    return df.withColumn(column, dates.timestamp_ntz_literal(load_time))


def _strict_int_date(column: str) -> Column:
    failure = F.raise_error(F.format_string(f"{column} names no day: %d", column))
    return F.when(
        dates.has_eight_digits(column), F.coalesce(dates.int_date(column), failure)
    )
