"""Schemas and reader for the corpus tables, each stored in a folder as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratamart.session import apply_join_settings
from stratamart.sources.parquet import table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    reader = apply_join_settings(spark).read.schema(CORPUS_TABLES[table])
    return reader.parquet(table_path(folder, table))
