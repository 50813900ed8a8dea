"""Build a tokenized training mix from raw documents in five materialized stages.

Every stage but the last passes rows through unmodified, including extra columns, and never
truncates text. Null or empty text is treated as non-toxic and fails the quality rules; a null
language or source is allowed. Deduplication keeps the smallest id (nulls last) and collapses
identical rows into one. Upsampled documents keep their original id. Empty input produces empty
output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.llm.frames import filter_on_derived_columns
from stratamart.llm.jaccard_join import drop_near_duplicates
from stratamart.llm.mixing import apply_mixture
from stratamart.llm.quality_rules import evaluate_quality, fit_language_references
from stratamart.llm.queries import mixture_plan, tokenize, toxicity_model
from stratamart.llm.tables import read_corpus_table
from stratamart.llm.toxicity import score_toxicity
from stratamart.session import build_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic by a classifier trained on the labels in ``sf_dir``."""
    model = toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_on_derived_columns(
        docs, lambda df: score_toxicity(df, model), F.col("predicted") == 0
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language."""
    references = fit_language_references(docs)
    return filter_on_derived_columns(
        docs, lambda df: evaluate_quality(df, references), F.col("kept")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return apply_mixture(docs, mixture_plan(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with token ids, plus checksums of the ids and of the decoded text."""
    return tokenize(docs).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the folders given on the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the tokenized mix")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
