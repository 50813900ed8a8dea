"""Multinomial naive Bayes that keeps term counts in a DataFrame to scale to any vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.operators.joins import join_on

SMOOTHING = 0.1


def classify(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Classify each row of ``df`` by its ``terms``, adding ``prediction`` and ``probability``.

    ``train_df`` must have a ``terms`` column and a low-cardinality ``label`` column.
    """
    train_terms = train_df.select("label", F.explode("terms").alias("term"))
    vocab_size = train_terms.agg(F.count_distinct("term")).first()[0]
    smoothed_total = F.sum(F.size("terms")) + SMOOTHING * vocab_size
    classes = (
        train_df.groupBy("label")
        .agg(
            F.log(F.count("*")).alias("prior"),
            F.log(SMOOTHING / smoothed_total).alias("unseen"),
        )
        .agg(F.sort_array(F.collect_list(F.struct("*"))))
    )
    # Score each term as unseen in every class, then add a log-likelihood gain where it occurs.
    gains = train_terms.groupBy("term", "label").agg(
        F.log1p(F.count("*") / SMOOTHING).alias("gain")
    )
    vocab = gains.select(
        "term", F.lit(None).alias("label"), F.lit(None).alias("gain")
    ).distinct()
    input_terms = (
        df.select("terms")
        .distinct()
        .select(_digest(), F.explode("terms").alias("term"))
    )
    gain_entry = F.when(F.isnotnull("label"), F.struct("label", "gain"))
    evidence = (
        join_on(input_terms, gains.union(vocab), ["term"], "inner")
        .groupBy("_digest", "label")
        .agg(F.round(F.sum("gain"), 9).alias("gain"), F.count("*").alias("terms"))
        .groupBy("_digest")
        .agg(
            F.map_from_entries(F.collect_list(gain_entry)).alias("_gains"),
            F.max("terms").alias("_known"),
        )
    )

    def joint_log_likelihood(class_stats: Column) -> Column:
        gain = F.zeroifnull(F.try_element_at("_gains", class_stats["label"]))
        return (
            class_stats["prior"] + class_stats["unseen"] * F.zeroifnull("_known") + gain
        )

    scores = F.col("_scores")
    max_score = F.col("_best")
    normalizer = F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    prediction = F.element_at(
        "_classes", F.array_position(scores, max_score).cast("int")
    )["label"]
    return (
        join_on(df.select("*", _digest()), evidence, ["_digest"], "left")
        .withColumn("_classes", classes.scalar())
        .withColumn("_scores", F.transform("_classes", joint_log_likelihood))
        .withColumn("_best", F.array_max(scores))
        .select(
            *df.columns,
            prediction.alias("prediction"),
            (1 / normalizer).alias("probability"),
        )
    )


def _digest() -> Column:
    """Hash a row's ``terms`` into a compact join key to carry on each exploded term."""
    return F.unhex(F.md5(F.to_json("terms"))).alias("_digest")
