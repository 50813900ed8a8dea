"""A toxicity classifier on character n-grams scaled by naive Bayes (Wang and Manning, ACL 2012).

Features are the n-grams of a text's distinct lowercased words, each padded with a space on both
sides. Each feature is scaled by its log-count ratio between toxic and clean texts, and a logistic
regression is fitted on the result. Features are not normalized by text length, so a single slur has
the same weight in long and short texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratamart.llm.arrays import (
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
)
from stratamart.llm.frames import summarize_texts, with_text_fields
from stratamart.llm.words import ALPHANUMERIC, Words, code_points
from stratamart.session import materialize, new_scratch_folder

NGRAM_LENGTHS = range(3, 9)
MAX_EXAMPLES = 40_000
# The model is broadcast at 16 bytes per feature. Larger models are rejected, never truncated.
MAX_FEATURES = 1 << 22
# Feature selection: an n-gram must be at least twice as frequent in one class as in the other,
# with a G-test p-value below 0.0001.
MIN_RATIO = 2
MIN_EVIDENCE = 15

_EXAMPLES_PER_TASK = 8_000
_CHARACTERS_AT_ONCE = 1 << 19


class ToxicityModel(NamedTuple):
    """Selected n-gram hashes, their coefficients scaled by log-count ratio, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    documents: DataFrame, labels: DataFrame, *, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on at most ``max_examples`` labelled documents, sampled by a hash of the id.

    ``labels`` has columns ``doc_id`` and ``toxic``. Labels other than 0 and 1 are ignored, and an id
    with both is treated as toxic. Exact duplicates and most near-duplicates count once. Without
    examples of both classes, the model returns a constant score, which is below 0.5 unless most
    examples are toxic.
    """
    examples = materialize(
        _sample_training_examples(documents, labels, max_examples), "toxicity-examples"
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    grams, ratios = _log_count_ratios(examples)
    if not len(grams):
        prior = (n_toxic + 0.5) / (n_examples + 2)
        return ToxicityModel(grams, ratios, math.log(prior / (1 - prior)))
    vectors = _scaled_features(examples, grams, ratios)
    regression = LogisticRegression(
        labelCol="toxic", regParam=1 / n_examples, standardization=False, tol=1e-5
    )
    lr_model = regression.fit(
        vectors.coalesce(math.ceil(n_examples / _EXAMPLES_PER_TASK))
    )
    return ToxicityModel(
        grams, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text, and ``predicted``, which is 1 if score >= 0.5.

    Only the text column is read. Null or empty texts have no features and are scored from the
    intercept alone. Duplicate rows are preserved and get equal scores, empty input returns no rows,
    and existing ``score`` and ``predicted`` columns are overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list:
        grams, weights, intercept = broadcast_model.value
        text_idx, feature_idx, values = _extract_features(texts, grams)
        margin = intercept + np.bincount(
            text_idx, values * weights[feature_idx], len(texts)
        )
        return [(1 + np.tanh(margin / 2)) / 2]

    scored = with_text_fields(documents, score_batch, "score double", text)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )

    # Every word of a heavily duplicated text would appear predictive of its label. Group texts by
    # a signature of two MinHash values and keep one example per signature and label.
    def compute_signatures(texts: pa.Array) -> list:
        words = Words(texts, lower=True)
        shingles = np.split(words.window_hashes(5), words.offsets[1:-1])
        signatures = [
            hashes.min() ^ mix64(hashes).min() if len(hashes) else 0
            for hashes in shingles
        ]
        return [np.array(signatures, np.uint64).view(np.int64)]

    row_number = F.row_number().over(
        Window.partitionBy("family", "toxic").orderBy("doc_id", "text")
    )
    signatures_df = with_text_fields(
        labelled, compute_signatures, "family bigint", "text"
    )
    return (
        signatures_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("text", "toxic")
    )


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return all discriminative n-grams and their smoothed log-count ratios."""

    def count_ngrams(texts: pa.Array, toxic: pa.Array) -> Iterator[list]:
        text_idx, word_idx, vocabulary = _distinct_words(texts)
        toxic_counts = np.bincount(
            word_idx, toxic.to_numpy()[text_idx], len(vocabulary)
        ).astype(np.int64)
        clean_counts = np.bincount(word_idx, minlength=len(vocabulary)) - toxic_counts
        for gram_word_idx, grams in _iter_ngram_hashes(vocabulary):
            columns = [
                grams.view(np.int64),
                toxic_counts[gram_word_idx],
                clean_counts[gram_word_idx],
            ]
            occurrences = pa.table(columns, ["gram", "toxic", "clean"])
            grouped = occurrences.group_by("gram", use_threads=False)
            sums = grouped.aggregate([("toxic", "sum"), ("clean", "sum")])
            yield [
                sums[name].combine_chunks()
                for name in ("gram", "toxic_sum", "clean_sum")
            ]

    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    schema = "gram bigint, toxic bigint, clean bigint"
    partial_counts = summarize_texts(
        examples, count_ngrams, schema, "text", F.col("toxic")
    )
    counts = materialize(partial_counts.groupBy("gram").agg(*sums), "gram-counts")
    total_toxic, total_clean = counts.agg(*sums).first()
    if not (total_toxic and total_clean):
        return np.empty(0, np.uint64), np.empty(0)

    toxic_share = total_toxic / (total_toxic + total_clean)
    toxic, clean = F.col("toxic"), F.col("clean")

    def g_test_term(observed: Column, expected_share: float) -> Column:
        return F.coalesce(
            observed * F.log(observed / ((toxic + clean) * expected_share)), F.lit(0)
        )

    g_statistic = 2 * (
        g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)
    )
    log_ratio = F.log((toxic + toxic_share) / total_toxic) - F.log(
        (clean + 1 - toxic_share) / total_clean
    )
    selected = counts.filter(
        (g_statistic >= MIN_EVIDENCE) & (F.abs(log_ratio) >= math.log(MIN_RATIO))
    )
    if selected.count() > MAX_FEATURES:
        raise ValueError(
            "The model would be too large to broadcast; lower max_examples"
        )
    features = selected.select("gram", log_ratio).toArrow().sort_by("gram")
    grams, ratios = (column.to_numpy() for column in features.columns)
    return grams.view(np.uint64), ratios


def _scaled_features(
    examples: DataFrame, grams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Materialize each example's label and scaled ``features`` vector."""

    def vectorize(texts: pa.Array) -> list:
        text_idx, feature_idx, values = _extract_features(texts, grams)
        lengths = np.bincount(text_idx, minlength=len(texts))
        columns = feature_idx.astype(np.int32), values * ratios[feature_idx]
        return [to_list_array(lengths, column) for column in columns]

    scaled = with_text_fields(
        examples, vectorize, "indices array<int>, values array<double>", "text"
    )
    # Match MLlib's sparse vector storage format, so rows read back as vectors without a Python UDF.
    vector_type = F.lit(0).cast("tinyint").alias("type")
    size = F.lit(len(grams)).alias("size")
    vector = F.struct(vector_type, size, "indices", "values")
    spark = examples.sparkSession
    folder = new_scratch_folder(spark, "toxicity-features")
    scaled.select("toxic", vector.alias("features")).write.parquet(folder)
    schema = StructType().add("toxic", "integer").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(folder)


def _extract_features(
    texts: pa.Array, grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as arrays of text indices, feature indices and values.

    Each value is log2(1 + the number of distinct words in the text that contain the n-gram).
    """
    text_idx, word_idx, vocabulary = _distinct_words(texts)
    index = HashIndex(grams)
    matches = [np.empty(0, np.int64)]
    for gram_word_idx, hashes in _iter_ngram_hashes(vocabulary):
        match_idx, feature_idx = index.find(hashes)
        matches.append(_distinct(gram_word_idx[match_idx] << 32 | feature_idx))
    matches = _distinct(np.concatenate(matches))
    lengths = np.bincount(matches >> 32, minlength=len(vocabulary))
    word_features = matches & 0xFFFFFFFF
    text_features = word_features[
        concat_ranges(lengths_to_offsets(lengths)[word_idx], lengths[word_idx])
    ]
    pairs, n_words = np.unique(
        np.repeat(text_idx, lengths[word_idx]) << 32 | text_features, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, np.log2(1 + n_words)


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text and word indices of each distinct (text, word) pair, and the vocabulary."""
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    encoded = pc.dictionary_encode(words.strings())
    pairs = _distinct(words.owners() << 32 | encoded.indices.to_numpy())
    return pairs >> 32, pairs & 0xFFFFFFFF, encoded.dictionary.cast(pa.string())


def _iter_ngram_hashes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each n-gram's word index and hash, in bounded chunks regardless of word length."""
    characters, lengths = code_points(pc.binary_join_element_wise(" ", words, " ", ""))
    offsets = lengths_to_offsets(lengths)
    for start in range(0, len(characters), _CHARACTERS_AT_ONCE):
        stop = min(start + _CHARACTERS_AT_ONCE, len(characters))
        word_idx = parent_indices(np.diff(offsets.clip(start, stop)))
        remaining_chars = offsets[word_idx + 1] - np.arange(start, stop)
        padded_chunk = np.pad(
            characters[start : stop + NGRAM_LENGTHS.stop], (0, NGRAM_LENGTHS.stop)
        )
        rolling_hashes = np.zeros(len(word_idx), np.uint64)
        results = []
        for length in range(1, NGRAM_LENGTHS.stop):
            rolling_hashes = mix64(
                rolling_hashes + padded_chunk[length - 1 :][: len(word_idx)]
            )
            if length in NGRAM_LENGTHS:
                within_word = remaining_chars >= length
                results.append((word_idx[within_word], rolling_hashes[within_word]))
        yield tuple(map(np.concatenate, zip(*results)))


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_runs(sorted_values)[0]]
