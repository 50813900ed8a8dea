"""Date expressions, including conversion of source dates encoded as yyyymmdd integers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratamart.functions import ColumnOrName, as_column
from stratamart.functions.numbers import integer_divide


def has_eight_digits(number: ColumnOrName) -> Column:
    """Check whether an integer is positive and has the eight digits of a yyyymmdd date."""
    return as_column(number).between(10_000_000, 99_999_999)


def int_date(number: ColumnOrName) -> Column:
    """Convert a yyyymmdd integer to a date, or null if it is invalid.

    Validation uses integer arithmetic, so no strings are formatted or parsed and invalid values
    never raise.
    """
    number = as_column(number)
    year = integer_divide(number, 10_000)
    month = integer_divide(number, 100) % 100
    day = number % 100
    is_valid = (
        has_eight_digits(number)
        & month.between(1, 12)
        & day.between(1, _days_in_month(year, month))
    )
    return F.when(is_valid, F.make_date(year, month, day))


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month index; subtracting two gives the difference in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def age_in_years(birthdate: ColumnOrName, as_of: date) -> Column:
    """Return the age on ``as_of``; a 29 February birthday falls on 1 March in non-leap years."""
    is_before_birthday = (
        F.month(birthdate) * 100 + F.dayofmonth(birthdate)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birthdate) - is_before_birthday.cast("int")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _days_in_month(year: Column, month: Column) -> Column:
    is_leap_year = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    february_days = 28 + is_leap_year.cast("int")
    return (
        F.when(month == 2, february_days)
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
