"""Per-product outlier detection for sales lines that pass the fixed cleaning rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.functions.text import normalize_text_key
from stratamart.operators.joins import join_on, with_group_aggregates
from stratamart.session import materialize

# A product with fewer lines than this falls back to its category's baseline.
MIN_LINES = 8
# A category with fewer sold products than this falls back to the global baseline.
MIN_PRODUCTS = 8
# The interdecile range (p10 to p90) of a normal distribution, in standard deviations.
INTERDECILE_RANGE_SIGMAS = 2.563
# Deciles are estimated from histograms with this many bins per unit of the transformed measure.
BINS_PER_UNIT = 20


@dataclass(frozen=True)
class Measure:
    """A column to check for outliers, with a transform that makes it roughly symmetric."""

    name: str
    to_scale: Callable[[Column], Column]
    from_scale: Callable[[Column], Column]
    least_spread: float

    @property
    def scaled(self) -> Column:
        return self.to_scale(F.col(self.name).cast("double"))


MEASURES = (
    Measure("price", F.log, F.exp, least_spread=0.2),
    Measure("quantity", lambda units: F.log(F.abs(units)), F.exp, least_spread=0.5),
    Measure(
        "shipping_days",
        lambda days: F.signum(days) * F.sqrt(F.abs(days)),
        lambda root: root * F.abs(root),
        least_spread=0.5,
    ),
)
_PRICE_INDEX = 0


def find_outlier_lines(
    lines: DataFrame, versions: DataFrame, threshold: float
) -> DataFrame:
    """Return the rows of ``StarSchema.lines`` with any robust z-score above ``threshold``.

    ``versions`` holds product numbers in ``prd_key``, with ``cat_id`` and ``prd_cost``. Baselines
    use medians and interdecile ranges, which are robust to outliers. Each result reports the
    highest-scoring measure as its ``reason``, with that measure's ``usual_value``. Every line is
    scored, even if its product is null, is not in the catalogue or has no cost.
    """
    measured = lines.withColumns(
        {
            "product": normalize_text_key("product_number"),
            "shipping_days": F.datediff("shipping_date", "order_date"),
        }
    )
    z_scores = [
        F.abs(measure.scaled - F.col(f"{index}_centre"))
        / F.greatest(f"{index}_spread", F.lit(measure.least_spread))
        for index, measure in enumerate(MEASURES)
    ]
    results = [
        F.struct(
            z_scores[index].alias("score"),
            F.lit(measure.name).alias("reason"),
            measure.from_scale(F.col(f"{index}_centre")).alias("usual_value"),
        )
        for index, measure in enumerate(MEASURES)
    ]
    id_cols = ["order_number", "product_number", "customer_id", "order_date"]
    return (
        join_on(measured, _compute_baselines(measured, versions), ["product"], "inner")
        .filter(F.greatest(*z_scores) > threshold)
        .select(
            *id_cols,
            *[m.name for m in MEASURES],
            F.inline(F.array(F.greatest(*results))),
        )
    )


def _compute_baselines(measured: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute ``<index>_centre`` and ``<index>_spread`` for each measure of each sold product.

    The spread is the category's median within-product spread. A low-volume product also takes its
    centre from the category, with a wider spread. Its expected price is then its cost times the
    category's markup, or the category's median price if it has no cost. Small or missing
    categories fall back to the global baseline.
    """
    catalogue = versions.groupBy(normalize_text_key("prd_key").alias("product")).agg(
        F.min(normalize_text_key("cat_id")).alias("category"),
        F.avg(F.log("prd_cost")).alias("log_cost"),
    )
    products = materialize(
        _compute_deciles(measured).join(catalogue, "product", "left"), "product-norms"
    )

    has_baseline = (F.col("lines") >= MIN_LINES) & F.isnotnull("product")
    cost_offset = F.when(F.col("measure") == _PRICE_INDEX, F.col("log_cost"))
    product_spread = F.when(
        has_baseline, (F.col("high") - F.col("low")) / INTERDECILE_RANGE_SIGMAS
    )

    def aggregate_peer_stats(min_count: int) -> Column:
        def approx_deciles(value: Column) -> Column:
            return F.when(
                F.count(value) >= min_count, F.percentile_approx(value, [0.1, 0.5, 0.9])
            )

        return F.struct(
            approx_deciles(F.col("median") - cost_offset).alias("markups"),
            approx_deciles(F.col("median")).alias("levels"),
            F.percentile_approx(product_spread, 0.5).alias("within"),
        )

    peer_groups = F.when(F.isnotnull("category"), F.col("in_category")), F.col(
        "overall"
    )
    within_spread = F.coalesce(*[group["within"] for group in peer_groups], F.lit(0.0))

    def make_baseline(centre: Column, spread: Column) -> Column:
        return F.when(
            centre.isNotNull(), F.struct(centre.alias("centre"), spread.alias("spread"))
        )

    def make_fallback_baseline(deciles: Column, offset: Column) -> Column:
        return make_baseline(
            offset + deciles[1],
            F.hypot(
                within_spread, (deciles[2] - deciles[0]) / INTERDECILE_RANGE_SIGMAS
            ),
        )

    baseline = F.coalesce(
        make_baseline(F.when(has_baseline, F.col("median")), within_spread),
        *[
            make_fallback_baseline(group["markups"], cost_offset)
            for group in peer_groups
        ],
        *[make_fallback_baseline(group["levels"], F.lit(0.0)) for group in peer_groups],
    )
    category_stats = aggregate_peer_stats(MIN_PRODUCTS).alias("in_category")
    global_stats = products.groupBy("measure").agg(
        aggregate_peer_stats(1).alias("overall")
    )
    return (
        with_group_aggregates(products, ["category", "measure"], category_stats)
        .transform(join_on, global_stats, ["measure"], "left")
        .withColumn("norm", baseline)
        .groupBy("product")
        .pivot("measure", list(range(len(MEASURES))))
        .agg(F.max("norm.centre").alias("centre"), F.max("norm.spread").alias("spread"))
    )


def _compute_deciles(measured: DataFrame) -> DataFrame:
    """Compute the line count, p10, p50 and p90 of each transformed measure per product.

    Values are binned first, so even a best seller's window partition holds only non-empty bins.
    """
    bins = [F.rint(measure.scaled * BINS_PER_UNIT).cast("int") for measure in MEASURES]
    window = Window.partitionBy("product", "measure")
    cumulative_share = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(
        window
    )
    deciles = [
        F.min(F.when(F.col("share") >= quantile, F.col("bin") / BINS_PER_UNIT)).alias(
            name
        )
        for name, quantile in {"low": 0.1, "median": 0.5, "high": 0.9}.items()
    ]
    return (
        measured.select("product", F.posexplode(F.array(*bins)).alias("measure", "bin"))
        .filter(F.isnotnull("bin"))
        .groupBy("product", "measure", "bin")
        .count()
        .withColumn("share", cumulative_share)
        .groupBy("product", "measure")
        .agg(F.sum("count").alias("lines"), *deciles)
    )
