"""Monthly demand forecasts per product category, using a trend and multiplicative seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratamart.functions.dates import month_index, month_start
from stratamart.functions.numbers import total
from stratamart.operators.copies import weighted_count, weighted_sum
from stratamart.plans.star import StarSchema

# Half-life of the exponential decay applied to each month's weight.
HALF_LIFE_MONTHS = 36
# Months are down-weighted until the category reaches this cumulative share of its sales lines, so
# the empty years after an outlying early date are not mistaken for zero demand.
ESTABLISHED_SHARE = 0.01


def forecast_demand(star: StarSchema, cutoff: date, horizon: int) -> DataFrame:
    """Return forecast and actual units per category for ``horizon`` months from the cutoff month.

    The trend is a linear fit to the 12-month moving average, which removes seasonality. A calendar
    month's seasonal factor is the ratio of its sales to that trend. The fit uses all earlier
    months and weights recent ones more heavily.
    """
    first_month = month_start(F.lit(cutoff))
    step, units = F.col("step"), F.col("units")
    monthly = (
        star.with_products(star.lines.filter(F.col("quantity") > 0), "category")
        .withColumn("step", month_index("order_date") - month_index(first_month))
        .filter(F.isnotnull("category") & (step < horizon))
        .groupBy("category", "step")
        .agg(weighted_sum("quantity").alias("units"), weighted_count().alias("lines"))
    )

    by_category = Window.partitionBy("category")
    trailing_year = by_category.orderBy("step").rowsBetween(-11, 0)
    by_season = Window.partitionBy("category", F.pmod(step, 12))
    past_lines = F.sum(F.when(step < 0, F.col("lines")))
    cumulative_share = past_lines.over(by_category.orderBy("step")) / past_lines.over(
        by_category
    )
    ramp_up = F.least(cumulative_share / ESTABLISHED_SHARE, F.lit(1.0)) ** 4
    weight = F.when(step < 0, ramp_up * 2 ** (step / HALF_LIFE_MONTHS))

    # Each moving average is centred on its window's midpoint and takes its first month's weight.
    has_full_year = F.count("weight").over(trailing_year) == 12
    moving_avg_cols = {
        "yearly": F.avg(units).over(trailing_year),
        "year_weight": F.when(has_full_year, F.first("weight").over(trailing_year)),
    }
    mean_cols = {
        "mean_yearly": _weighted_mean(F.col("yearly"), "year_weight", by_category),
        "mean_step": _weighted_mean(step - 5.5, "year_weight", by_category),
    }
    offset = step - 5.5 - F.col("mean_step")
    covariance = _weighted_mean(
        offset * (F.col("yearly") - F.col("mean_yearly")), "year_weight", by_category
    )
    can_fit_slope = F.count("year_weight").over(by_category) > 1
    slope = F.when(
        can_fit_slope,
        F.try_divide(covariance, _weighted_mean(offset**2, "year_weight", by_category)),
    )
    linear_fit = F.col("mean_yearly") + slope * (step - F.col("mean_step"))
    trend = F.greatest(
        F.coalesce(linear_fit, _weighted_mean(units, "weight", by_category)), F.lit(0.0)
    )
    seasonal_factor = F.try_divide(
        _weighted_mean(units, "weight", by_season),
        _weighted_mean(F.col("trend"), "weight", by_season),
    )
    return (
        _fill_missing_months(monthly, horizon)
        .withColumn("weight", weight)
        .withColumns(moving_avg_cols)
        .withColumns(mean_cols)
        .withColumn("trend", trend)
        .withColumn(
            "forecast_units", F.col("trend") * F.coalesce(seasonal_factor, F.lit(1.0))
        )
        .filter(step >= 0)
        .select(
            "category",
            F.add_months(first_month, step).alias("forecast_month"),
            units.alias("actual_units"),
            "forecast_units",
        )
    )


def _weighted_mean(value: Column, weight: str, window: WindowSpec) -> Column:
    return F.try_divide(
        F.sum(value * F.col(weight)).over(window), F.sum(weight).over(window)
    )


def _fill_missing_months(monthly: DataFrame, horizon: int) -> DataFrame:
    """Zero-fill missing months after each category's first sale; drop those with no history."""
    by_step = Window.partitionBy("category").orderBy("step")
    steps_until_next = F.sequence(
        "step", F.lead("step", default=horizon).over(by_step) - 1
    )
    return (
        monthly.withColumns(
            {"steps": steps_until_next, "first": F.first("step").over(by_step)}
        )
        .filter(F.col("first") < 0)
        .select(
            "category", "units", "lines", F.posexplode("steps").alias("gap", "step")
        )
        .groupBy("category", "step")
        .agg(
            *[
                total(F.when(F.col("gap") == 0, F.col(c))).alias(c)
                for c in ("units", "lines")
            ]
        )
    )
