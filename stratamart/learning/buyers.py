"""Customer segmentation and repeat-purchase prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions.numbers import total
from stratamart.operators.joins import distinct_keys, join_on, hint_sort_merge
from stratamart.session import materialize

# Restart k-means with a new seed until the two lowest costs are within the relative tolerance.
CLUSTERING_ATTEMPTS = 4
COST_TOLERANCE = 0.01

L2_REG_PARAM = 0.0001


def of_known_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep the rows whose ``customer_id`` exists in the CRM customer table."""
    known_ids = distinct_keys(customers, "cst_id", "customer_id")
    # Spark would push a semi join below the aggregation in ``rows`` and shuffle every sales line.
    return join_on(rows, hint_sort_merge(known_ids), ["customer_id"], "inner")


def order_days(sales: DataFrame, cutoff: date) -> DataFrame:
    """Sum cleaned sales before ``cutoff`` into an ``amount`` per ``customer_id`` and ``day``."""
    return (
        sales.filter(F.col("sls_order_dt") < F.lit(cutoff))
        .groupBy(
            F.col("sls_cust_id").alias("customer_id"),
            F.col("sls_order_dt").alias("day"),
        )
        .agg(F.sum("sls_sales").alias("amount"))
    )


def segment_buyers(
    sales: DataFrame, customers: DataFrame, today: date, k: int
) -> DataFrame:
    """Assign each buyer to one of ``k`` segments by recency, frequency and monetary value (RFM).

    Segments are k-means clusters of the log-transformed, standardized measures.
    """
    rfm_measures = {
        "recency_days": F.datediff(F.lit(today), F.max("day")),
        "order_days": F.count("*"),
        "sales_amount": total("amount"),
    }
    buyers = (
        order_days(sales, today)
        .groupBy("customer_id")
        .agg(*[measure.alias(name) for name, measure in rfm_measures.items()])
        .transform(of_known_customers, customers)
        .transform(materialize, "buyers")
    )
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in rfm_measures]
    means, stddevs = buyers.agg(
        F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
    ).first()
    if not any(stddevs):
        return buyers.withColumn("segment", F.lit(0))

    scaled = [
        (col - mean) / (stddev or 1.0)
        for col, mean, stddev in zip(log_cols, means, stddevs)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*scaled)))
    return _fit_kmeans(features_df, k).transform(features_df).drop("features")


def predict_repeat_purchases(
    sales: DataFrame, customers: DataFrame, cutoff: date, months: int
) -> DataFrame:
    """Predict the probability that each existing buyer reorders within ``months`` of ``cutoff``.

    A logistic regression is trained on features as of ``months`` earlier, so its labels are known
    by the cutoff. Later sales are used only to populate ``bought_again`` for evaluation.
    """
    as_of = F.lit(cutoff)
    train_as_of = F.add_months(F.lit(cutoff), -months)
    buyers = (
        sales.select("sls_cust_id", "sls_order_dt")
        .toDF("customer_id", "day")
        .distinct()
        .groupBy("customer_id")
        .agg(
            _purchase_features(train_as_of).alias("earlier_habits"),
            _has_order_between(train_as_of, as_of).cast("double").alias("label"),
            _purchase_features(as_of).alias("habits"),
            _has_order_between(as_of, F.add_months(as_of, months)).alias(
                "bought_again"
            ),
        )
        .filter(F.isnotnull("habits"))
        .transform(of_known_customers, customers)
        .transform(materialize, "habits")
    )
    probability = _fit_logistic_regression(
        buyers.filter(F.isnotnull("earlier_habits")), F.col("habits")
    )
    return buyers.select(
        "customer_id", "bought_again", probability.alias("probability")
    )


def _fit_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    # The default solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(k=k, tol=0.02, solver="row", predictionCol="segment")
    models = []
    for seed in range(CLUSTERING_ATTEMPTS):
        models.append(kmeans.setSeed(seed).fit(features_df))
        models.sort(key=lambda model: model.summary.trainingCost)
        best_cost, *other_costs = (model.summary.trainingCost for model in models)
        if other_costs and other_costs[0] <= best_cost * (1 + COST_TOLERANCE):
            break
    return models[0]


def _has_order_between(start: Column, end: Column) -> Column:
    return F.count_if((F.col("day") >= start) & (F.col("day") < end)) > 0


def _purchase_features(cutoff: Column) -> Column:
    """Build features from a customer's order dates before ``cutoff``; null if there are none."""
    age = F.when(F.col("day") < cutoff, F.datediff(cutoff, "day"))
    recency = F.min(age)
    tenure = F.max(age)
    frequency = F.count(age)
    # Orders expected since the last purchase, at the customer's historical order rate.
    expected_orders = recency * frequency / (tenure - recency + 90)
    features = [
        recency,
        tenure,
        frequency,
        F.count_if(age <= 182),
        F.count_if(age <= 365),
        expected_orders,
    ]
    return F.when(frequency > 0, F.array(*map(F.log1p, features)))


def _fit_logistic_regression(train_df: DataFrame, features: Column) -> Column:
    """Fit a model and return its scoring expression, or the smoothed base rate for one class."""
    n_rows, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_rows):
        return F.lit((n_positive + 1) / (n_rows + 2))
    train_features = array_to_vector(F.col("earlier_habits")).alias("features")
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=L2_REG_PARAM, tol=1e-4
    )
    model = regression.fit(train_df.select(train_features, "label"))
    # Round so the result does not depend on the floating-point summation order across tasks.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (features[i] * weight for i, weight in enumerate(weights)), F.lit(intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
