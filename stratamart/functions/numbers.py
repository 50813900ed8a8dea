"""64-bit integer arithmetic for repairing and summing monetary values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratamart.functions import ColumnOrName, as_column


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide two integers, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def repaired_amount(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return ``quantity * abs(price)``; if either is null, fall back to ``amount`` if positive."""
    amount = _to_bigint(amount)
    return F.coalesce(
        _to_bigint(quantity) * F.abs(_to_bigint(price)), F.when(amount > 0, amount)
    )


def repair_price(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return ``price`` if positive, otherwise ``amount div quantity`` (null if undefined)."""
    price = _to_bigint(price)
    return F.when(price > 0, price).otherwise(
        integer_divide(_to_bigint(amount), F.nullifzero(quantity))
    )


def total(value: ColumnOrName) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def _to_bigint(number: ColumnOrName) -> Column:
    return as_column(number).cast("bigint")
