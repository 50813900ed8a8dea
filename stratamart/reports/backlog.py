"""Daily snapshots of sales lines that were ordered but not yet shipped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.operators.copies import weighted_sum
from stratamart.plans.star import StarSchema

_MEASURES = ("open_lines", "open_amount", "overdue_lines")


def daily_backlog(star: StarSchema, today: date) -> DataFrame:
    """Return open lines, open amount and overdue lines per category and day before ``today``.

    To avoid exploding a line into one row per open day, each line emits at most three deltas: when
    it opens, becomes overdue and ships. The backlog is the running sum of the daily deltas.
    """
    open_date = F.col("order_date")
    amount = F.col("sales_amount")
    close_date = F.least("shipping_date", F.lit(today))
    day_after_due = F.date_add(F.least("due_date", F.lit(today)), 1)
    overdue_date = F.least(F.greatest(open_date, day_after_due), close_date)

    def make_delta(day: Column, *values: Column | int) -> Column:
        fields = [
            F.lit(value).cast("bigint").alias(name)
            for name, value in zip(_MEASURES, values)
        ]
        return F.struct(day.alias("day"), *fields)

    deltas = F.array(
        make_delta(open_date, 1, amount, 0),
        make_delta(overdue_date, 0, 0, 1),
        make_delta(close_date, -1, -amount, -1),
    )
    # Window partitions stay small: at most one row per calendar day.
    day_window = Window.partitionBy("category").orderBy("day")
    running_sums = {name: F.sum(name).over(day_window) for name in _MEASURES}
    snapshot_dates = F.sequence("day", F.date_sub("next_day", 1))
    return (
        star.with_customers(
            star.with_products(star.lines.filter(open_date < close_date), "category")
        )
        .select("*", F.inline(deltas))
        .groupBy("category", "day")
        .agg(*[weighted_sum(name).alias(name) for name in _MEASURES])
        .withColumns(running_sums | {"next_day": F.lead("day").over(day_window)})
        .filter(F.col("open_lines") > 0)
        .select(
            F.explode(snapshot_dates).alias("snapshot_date"), "category", *_MEASURES
        )
    )
