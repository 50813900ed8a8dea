"""Tests that the vectorized text helpers match pure Python on arbitrary text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratamart.llm.frames import filter_on_derived_columns, with_text_fields
from stratamart.llm.words import Words, word_count
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_physical_plan

TEXTS = st.lists(st.text("ab \n\x00é\u00a0", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_reference_and_hashes_uniquely_identify_windows(texts):
    words = Words(pa.array(texts))
    tokenized = [words_of(text) for text in texts]
    assert words.counts.tolist() == list(map(len, tokenized))
    assert words.strings().to_pylist() == [
        word for tokens in tokenized for word in tokens
    ]
    windows = [
        tuple(tokens[i : i + 3]) for tokens in tokenized for i in range(len(tokens))
    ]
    hashes = words.window_hashes(3).tolist()
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_spark_word_count_matches_reference(spark):
    counts = collect_by_id(
        documents(spark, EDGE_CASE_TEXTS).select(
            "doc_id", word_count("text").alias("n")
        )
    )
    assert [counts[doc_id]["n"] for doc_id in sorted(counts)] == [
        len(words_of(t)) for t in EDGE_CASE_TEXTS
    ]


def _with_length(df):
    return with_text_fields(
        df, lambda texts: [list(map(len, texts.to_pylist()))], "n int", "text"
    )


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    # The bytes are deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert _with_length(invalid_df).select("n").first().n == 3


def test_filter_evaluates_udf_once_and_preserves_input_columns(spark):
    df = with_conflicting_columns(
        documents(spark, ["a", "bb", None]), "n", "_row", "_fields"
    )
    filtered_df = filter_on_derived_columns(df, _with_length, F.col("n") == 2)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.columns == df.columns
    assert filtered_df.collect() == df.filter("doc_id = 1").collect()
