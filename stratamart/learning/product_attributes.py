"""Imputation of product costs and categories, trained on products with known values."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.functions.text import decode, normalize_text_key
from stratamart.learning.cross_fitting import cross_fit, categorical_terms, words
from stratamart.learning.naive_bayes import classify
from stratamart.operators.history import current_rows
from stratamart.operators.joins import flag_key_exists
from stratamart.plans.cleaning import PRODUCT_KEY_PARTS, PRODUCT_LINES

L2_REG_PARAM = 0.01
# Number of feature-hashing buckets. Hashing keeps every term regardless of vocabulary size.
COST_WEIGHTS = 1 << 18
MAX_COST = 2**31 - 1


def estimate_costs(versions: DataFrame) -> DataFrame:
    """Estimate an out-of-fold cost for every raw product version, with folds grouped by product.

    The model is a ridge regression of log cost on category, product line, start year and name
    tokens, so each feature has a multiplicative effect on the cost.
    """
    attribute_terms = categorical_terms(
        category=normalize_text_key(
            F.substring("prd_key", *PRODUCT_KEY_PARTS["cat_id"])
        ),
        line=decode("prd_line", PRODUCT_LINES),
        year=F.year("prd_start_dt"),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=COST_WEIGHTS
    )
    regression = LinearRegression(solver="l-bfgs", regParam=L2_REG_PARAM, tol=1e-3)

    def predict(train_df: DataFrame | None, df: DataFrame) -> DataFrame:
        estimate = F.lit(None).cast("double")
        if train_df is not None:
            df = regression.fit(hashing_tf.transform(train_df)).transform(
                hashing_tf.transform(df)
            )
            estimate = F.least(
                F.greatest(F.exp("prediction"), F.lit(1)), F.lit(MAX_COST)
            )
        return df.select(
            "prd_id",
            "prd_key",
            "prd_cost",
            F.isnull("label").alias("needs_cost"),
            estimate.alias("estimated_cost"),
        )

    log_cost = F.when(F.col("prd_cost") > 0, F.log("prd_cost"))
    terms = F.concat(attribute_terms, words("prd_nm"))
    return cross_fit(versions, terms, log_cost, normalize_text_key("prd_key"), predict)


def suggest_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Predict an out-of-fold category for every current cleaned product.

    The model is naive Bayes on name tokens, product line and log2 cost bucket. A fold with no
    training data falls back to the lowest category ID in use, with zero confidence.
    """
    current = flag_key_exists(
        current_rows(products, "prd_end_dt"), "cat_id", categories, "id", "labelled"
    )
    label = F.when(F.col("labelled"), normalize_text_key("cat_id"))

    def predict(train_df: DataFrame | None, df: DataFrame) -> DataFrame:
        if train_df is None:
            fallback = {
                "prediction": current.agg(F.min(label)).scalar(),
                "probability": F.lit(0.0),
            }
            df = df.withColumns(fallback)
        else:
            df = classify(train_df, df)
        return df.select(
            "prd_id",
            "cat_id",
            "prd_key",
            "labelled",
            F.col("prediction").alias("suggested_id"),
            F.col("probability").alias("confidence"),
        )

    attribute_terms = categorical_terms(
        line=F.col("prd_line"), cost=F.floor(F.log2("prd_cost"))
    )
    terms = F.concat(attribute_terms, words("prd_nm"))
    return cross_fit(current, terms, label, normalize_text_key("prd_key"), predict)
