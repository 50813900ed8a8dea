"""Out-of-fold prediction: score each row with a model that was not trained on it."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.operators.rows import union_by_name
from stratamart.session import materialize, run_concurrently

NUM_FOLDS = 4

# Takes the labelled rows of the other folds (None if there are none) and the rows to predict.
FoldPredictor = Callable[[DataFrame | None, DataFrame], DataFrame]


def words(text_col: str) -> Column:
    """Tokenize a text column into lowercase words. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def categorical_terms(**cols: Column) -> Column:
    """Encode values, including null, as terms like 'line=ROAD' that cannot collide with words."""
    terms = [
        F.concat_ws("", F.lit(f"{name}="), col.cast("string"))
        for name, col in cols.items()
    ]
    return F.array(*terms)


def cross_fit(
    df: DataFrame,
    terms: Column,
    label: Column,
    group_key: Column,
    predict: FoldPredictor,
) -> DataFrame:
    """Return out-of-fold predictions for ``df``. Rows with the same ``group_key`` share a fold.

    ``predict`` receives a deduplicated ``terms`` array column and a ``label`` column. Rows with a
    null label are excluded from training.
    """
    columns = {"terms": F.array_distinct(terms), "label": label}
    columns["fold"] = F.pmod(F.xxhash64(group_key), NUM_FOLDS)
    prepared = materialize(df.withColumns(columns), "terms")
    labelled_folds = set(
        prepared.filter(F.isnotnull("label")).agg(F.collect_set("fold")).first()[0]
    )
    if not labelled_folds:
        return predict(None, prepared)

    def predict_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        train_df = (
            prepared.filter(~in_fold & F.isnotnull("label"))
            if labelled_folds - {fold}
            else None
        )
        return predict(train_df, prepared.filter(in_fold))

    fold_tasks = [partial(predict_fold, fold) for fold in range(NUM_FOLDS)]
    return union_by_name(run_concurrently(df.sparkSession, *fold_tasks))
