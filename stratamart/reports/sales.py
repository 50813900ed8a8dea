"""Revenue and delivery reports by period, market and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.functions.dates import month_index, month_start
from stratamart.functions.numbers import total
from stratamart.functions.text import normalize_text_key
from stratamart.operators.copies import weighted_count, weighted_sum
from stratamart.operators.quantiles import integer_quantiles
from stratamart.operators.rows import spread
from stratamart.plans.star import StarSchema

CUBE_DIMENSIONS = ("country", "product_line", "order_year")

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_trend(star: StarSchema) -> DataFrame:
    """Return monthly orders, buyers and revenue, with a running total and prior-year revenue."""
    lines = star.with_products(_dated_lines(star)).withColumn(
        "order", normalize_text_key("order_number")
    )
    grouping_sets = [["order_month", "order"], ["order_month", "customer_id"]]
    amount = F.when(F.grouping("order") == 1, weighted_sum("sales_amount"))
    # Each month's orders are counted in the row with a null customer_id.
    per_customer = (
        lines.groupingSets(grouping_sets, "order_month", "order", "customer_id")
        .agg(amount.alias("amount"))
        .groupBy("order_month", "customer_id")
        .agg(F.count("order").alias("orders"), F.sum("amount").alias("amount"))
    )
    monthly_totals = (
        star.with_customers(per_customer)
        .groupBy("order_month")
        .agg(
            F.sum("orders").alias("orders"),
            weighted_count(F.col("has_customer")).alias("customers"),
            weighted_sum("amount").alias("sales_amount"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    month_window = Window.orderBy(month_index("order_month"))
    return monthly_totals.withColumns(
        {
            "running_amount": F.sum("sales_amount").over(month_window),
            "prior_year_amount": F.sum("sales_amount").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    )


def category_rollup(star: StarSchema) -> DataFrame:
    """Roll up lines, units, revenue and revenue share by subcategory, category and grand total."""
    measures = ["line_count", "quantity", "sales_amount"]
    sums = [weighted_sum(measure).alias(measure) for measure in measures]
    lines = star.with_customers(star.lines.withColumn("line_count", F.lit(1)))
    per_product = lines.groupBy("product_number").agg(*sums)
    level = (
        F.when(F.grouping("category") == 1, "total")
        .when(F.grouping("subcategory") == 1, "category")
        .otherwise("subcategory")
    )
    # An unpartitioned window is safe here: one row per category list entry, plus subtotals.
    grand_total = F.max(F.when(F.col("row_level") == "total", F.col("sales_amount")))
    share = F.try_divide("sales_amount", grand_total.over(Window.partitionBy()))
    return (
        star.with_products(per_product, "category", "subcategory")
        .rollup("category", "subcategory")
        .agg(level.alias("row_level"), *sums)
        .filter(F.col("line_count") > 0)
        .select(
            "row_level",
            "category",
            "subcategory",
            *measures,
            share.alias("amount_share"),
        )
    )


def market_cube(star: StarSchema) -> DataFrame:
    """Build a cube of lines, exact distinct orders and revenue over country, product line and year.

    ``cube`` with a distinct count would shuffle each order once per grouping set. Flagging each
    order's first cell in every group of every grouping set reduces the distinct count to a sum.
    """
    order_cells = (
        star.with_customers(star.with_products(star.lines, "product_line"), "country")
        .withColumn("order_year", F.year("order_date"))
        .groupBy(normalize_text_key("order_number").alias("order"), *CUBE_DIMENSIONS)
        .agg(
            weighted_count().alias("lines"),
            weighted_sum("sales_amount").alias("amount"),
        )
    )
    flags = _first_cell_flags()
    flag_names = {grouping_id: f"orders_{grouping_id}" for grouping_id in sorted(flags)}
    # Each task buffers its cells three times, so Spark must not coalesce these partitions.
    base_totals = (
        spread(order_cells, "order")
        .withColumns(
            {flag_names[grouping_id]: flag for grouping_id, flag in flags.items()}
        )
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("lines", "amount", *flag_names.values())
            ]
        )
    )
    grouping_id = F.grouping_id().cast("int")
    return (
        base_totals.cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id.alias("rolled_up"),
            F.sum("lines").alias("line_count"),
            F.get(F.array(*map(F.sum, flag_names.values())), grouping_id).alias(
                "orders"
            ),
            F.sum("amount").alias("sales_amount"),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, "line_count", "orders", "sales_amount")
    )


def delivery_performance(star: StarSchema) -> DataFrame:
    """Return shipped and late line counts and mean/median days to ship by country and order month.

    The exact median is computed from a histogram of days to ship, to avoid sorting large groups.
    """
    is_shipped = F.col("shipping_date") >= F.col("order_date")
    is_late = is_shipped & (F.col("shipping_date") > F.col("due_date"))
    lines = _dated_lines(star).withColumns(
        {
            "days": F.when(is_shipped, F.datediff("shipping_date", "order_date")),
            "late": is_late,
        }
    )
    histogram = (
        star.with_customers(star.with_products(lines), "country")
        .groupBy("country", "order_month", "days")
        .agg(
            weighted_count().alias("lines"),
            weighted_count(F.isnotnull("days")).alias("shipped"),
            weighted_count(F.col("late")).alias("late"),
        )
    )
    window = Window.partitionBy("country", "order_month")
    reaches_median = F.sum("shipped").over(window.orderBy("days")) * 2 >= F.sum(
        "shipped"
    ).over(window)
    total_days = F.sum(F.col("days") * F.col("shipped"))
    return (
        histogram.withColumn("past_middle", reaches_median)
        .groupBy("country", "order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("shipped").alias("shipped_lines"),
            F.sum("late").alias("late_lines"),
            F.try_divide(total_days, total("shipped")).alias("mean_days"),
            F.min(F.when(F.col("past_middle"), F.col("days"))).alias("median_days"),
        )
    )


def amount_quantiles(star: StarSchema) -> DataFrame:
    """Return the p50, p90 and p99 line amounts per category and order year."""
    lines = star.with_products(
        star.lines.filter(F.isnotnull("sales_amount")), "category"
    )
    with_year = lines.withColumn("order_year", F.year("order_date"))
    quantiles = integer_quantiles(
        with_year, ["category", "order_year"], "sales_amount", QUANTILES
    )
    return quantiles.withColumnRenamed("count", "line_count")


def _dated_lines(star: StarSchema) -> DataFrame:
    lines = star.lines.filter(F.isnotnull("order_date"))
    return lines.withColumn("order_month", month_start("order_date"))


def _first_cell_flags() -> dict[int, Column]:
    """Map each grouping id to a flag that is 1 for an order's first cell in each group, else 0.

    Every subset of the three dimensions is a prefix of one of their three rotations, so three
    sorts cover all eight grouping sets.
    """
    flags = {}
    for rotation in range(len(CUBE_DIMENSIONS)):
        dims = CUBE_DIMENSIONS[rotation:] + CUBE_DIMENSIONS[:rotation]
        order_window = Window.partitionBy("order").orderBy(*dims)
        is_first = F.lag("order").over(order_window).isNull()
        for prefix_len in range(len(dims) + 1):
            if prefix_len:
                dim = dims[prefix_len - 1]
                is_first |= ~F.lag(dim).over(order_window).eqNullSafe(F.col(dim))
            grouping_id = sum(
                1 << CUBE_DIMENSIONS[::-1].index(dim) for dim in dims[prefix_len:]
            )
            flags.setdefault(grouping_id, (F.isnotnull("order") & is_first).cast("int"))
    return flags
