"""Quality filtering based on repetition counts and distance from per-language references.

Each language has two reference histograms, fitted on all its documents: one of character classes
and one of its most frequent words. A text is rejected if the Jensen-Shannon distance between either
of its histograms and the reference exceeds a threshold. Small histograms are noisy, so thresholds
are relaxed for short texts, and the check is skipped below a minimum length.

References are stored in a table that supports any number of languages. Those of major languages
are broadcast to every task, and the rest are joined to their documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from stratamart.llm.frames import summarize_texts, unique_column_name, with_text_fields
from stratamart.llm.words import ALPHANUMERIC, Words, code_points
from stratamart.session import materialize

# Digits share the PLAIN class with lowercase letters: numeric text is detected by its lack of
# common words instead.
SPACE, PLAIN, CAPITAL, PUNCTUATION, SIGN, UNPRINTABLE = CLASSES = range(6)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
COMMON_WORDS = 24
MIN_LANGUAGE_DOCUMENTS = 10
# A language is major if it has at least 1 in N documents, so there are at most N major languages.
MAJOR_LANGUAGE_DIVISOR = 1_000
MAX_BROADCAST_BYTES = 32 << 20

# Proportions are summed as integers so that results do not depend on row order.
_SHARE_STEPS = 1_000
_TEXT_WEIGHT = 1 << 24
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_VERDICTS_SCHEMA = (
    "base_failed boolean, class_distance double, word_distance double, kept boolean"
)

# One row of the language reference table.
_Reference = Mapping[str, list]


class DistanceLimit(NamedTuple):
    """Threshold of ``sqrt(distance**2 + noise / n)`` for histograms of ``n >= min_count`` items."""

    distance: float
    noise: float
    min_count: int

    def usage(self, distances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each distance-to-threshold ratio, or 0 if the histogram has too few items."""
        thresholds = np.sqrt(self.distance**2 + self.noise / np.maximum(counts, 1))
        return np.where(counts >= max(1, self.min_count), distances / thresholds, 0)


class QualityRules(NamedTuple):
    """Thresholds that a text must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    classes: DistanceLimit = DistanceLimit(distance=0.15, noise=8, min_count=100)
    words: DistanceLimit = DistanceLimit(distance=0.3, noise=5, min_count=50)


def fit_language_references(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Materialize a reference table with one row per ``lang`` that has enough ``documents``.

    ``class_shares`` holds the median character class proportions of a language's documents.
    ``word_shares`` holds the relative frequencies of its most common ``words``, with a final bin
    for all other words. These are averaged over documents close to the medians and normalized by
    length, so neither a huge text nor junk making up a third of the rows can dominate a reference.
    Documents without a language form a reference, keyed by "", only if no language has one.
    """
    documents = documents.select(text, _normalize_language(lang)).toDF("text", "lang")
    medians = materialize(_median_class_shares(documents), "class-shares")
    documents, major_refs = _with_references(documents, medians, F.col("lang"), "minor")

    def count_words(texts: pa.Array, langs: pa.Array, minor_refs: pa.Array) -> list:
        class_counts = _class_histograms(texts)
        is_inlier = np.zeros(len(texts), bool)
        for rows, reference in _group_by_language(langs, major_refs.value, minor_refs):
            distances = jensen_shannon(
                class_counts[rows], np.array(reference["class_shares"])
            )
            is_inlier[rows] = (
                rules.classes.usage(distances, class_counts[rows].sum(axis=1)) <= 1
            )
        words = Words(texts.filter(is_inlier), ALPHANUMERIC, lower=True)
        weights = _TEXT_WEIGHT // np.maximum(
            words.counts, max(1, rules.words.min_count)
        )
        per_text = pa.table({"lang": langs.filter(is_inlier), "n": weights})
        per_word = per_text.take(words.owners()).append_column("word", words.strings())
        totals = per_word.group_by(["lang", "word"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        return [totals[name].combine_chunks() for name in ("lang", "word", "n_sum")]

    schema = "lang string, word string, n bigint"
    partial_counts = summarize_texts(
        documents, count_words, schema, "text", F.col("lang"), F.col("minor")
    )
    references = materialize(
        medians.join(_common_words(partial_counts), "lang"), "language-references"
    )
    labelled_refs = references.where(F.col("lang") != "")
    return references if labelled_refs.isEmpty() else labelled_refs


def evaluate_quality(
    documents: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Add counts, reference distances and a ``kept`` flag, computed over each full text.

    The counts are ``n_words`` (whitespace-delimited words), ``word_chars`` (characters in those
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a repeated 5-gram). ``base_failed`` is true if there are too few
    words or too many repeated words. ``class_distance`` and ``word_distance`` range from 0 to 1.

    Each text is compared with its language's reference. If that is missing or too distant, the
    best-matching major language is used as a fallback, so a wrong language label does not cause a
    good text to be rejected. If no reference is available, distances are null and only the count
    rules apply. A null text is treated as empty: it has null distances and fails. Duplicate rows
    are preserved and get identical results, empty input returns no rows, and existing columns with
    these names are overwritten.
    """
    language = _normalize_language(lang)
    ref_col = unique_column_name(documents, "reference")
    documents, major_refs = _with_references(documents, references, language, ref_col)

    def evaluate_batch(texts: pa.Array, langs: pa.Array, minor_refs: pa.Array) -> list:
        n_words, *counts, n_repeated = _base_counts(texts)
        is_repetitive = 100 * n_repeated > rules.max_repeat_percent * n_words
        failed = (n_words < rules.min_words) | is_repetitive
        lang_groups = _group_by_language(langs, major_refs.value, minor_refs)
        distances, ratios = _nearest_reference(
            texts, lang_groups, major_refs.value.values(), rules
        )
        distance_arrays = [pa.array(column, from_pandas=True) for column in distances]
        return [
            n_words,
            *counts,
            n_repeated,
            failed,
            *distance_arrays,
            ~failed & ~(ratios > 1),
        ]

    schema = f"{_COUNTS_SCHEMA}, {_VERDICTS_SCHEMA}"
    return with_text_fields(
        documents, evaluate_batch, schema, text, language, F.col(ref_col)
    ).drop(ref_col)


def jensen_shannon(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each histogram's base-2 Jensen-Shannon distance from ``reference``; NaN if empty."""
    totals = histograms.sum(axis=1)
    probs = histograms / np.maximum(totals, 1)[:, None]

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    divergence = (
        entropy((probs + reference) / 2) - (entropy(probs) + entropy(reference)) / 2
    )
    return np.where(totals > 0, np.sqrt(divergence.clip(0, 1)), np.nan)


def _normalize_language(lang: str) -> Column:
    return F.coalesce(F.make_valid_utf8(lang), F.lit(""))


def _with_references(
    documents: DataFrame, references: DataFrame, language: Column, out: str
) -> tuple[DataFrame, Broadcast]:
    """Join minor-language references as ``out`` and broadcast the major ones, keyed by language."""
    n_documents = references.agg(F.sum("documents")).first()[0] or 1
    is_major = F.col("documents") * MAJOR_LANGUAGE_DIVISOR >= n_documents
    major_rows = references.where(is_major).toArrow().sort_by("lang").to_pylist()
    major_refs = documents.sparkSession.sparkContext.broadcast(
        {row["lang"]: row for row in major_rows}
    )

    minor_refs = references.where(~is_major).select(F.struct("*").alias(out))
    n_bytes = minor_refs.agg(F.sum(F.octet_length(F.to_json(out)))).first()[0]
    if not n_bytes:
        return documents.withColumn(out, F.lit(None).cast("string")), major_refs
    if n_bytes <= MAX_BROADCAST_BYTES:
        minor_refs = F.broadcast(minor_refs)
    return (
        documents.join(minor_refs, language.eqNullSafe(F.col(out)["lang"]), "left"),
        major_refs,
    )


def _group_by_language(
    langs: pa.Array, major_refs: Mapping[str, _Reference], minor_refs: pa.Array
) -> Iterator[tuple[np.ndarray, _Reference]]:
    """Yield (row indices, reference) for each language that has a reference."""
    for lang in langs.unique().to_pylist():
        rows = np.flatnonzero(pc.equal(langs, lang))
        if reference := major_refs.get(lang) or minor_refs[rows[0]].as_py():
            yield rows, reference


def _base_counts(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    word_chars = np.diff(
        lengths_to_offsets(pc.utf8_length(words.strings()).to_numpy())[words.offsets]
    )
    n_symbols, n_dup_lines = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_dup_lines[row] = len(lines) - len(set(lines))
        n_symbols[row] = len(text) - len(text.translate(None, SYMBOLS.encode()))
    return [
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
    ]


def _count_repeated_words(words: Words) -> np.ndarray:
    rows = words.owners()
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    ngram_hashes = (
        words.window_hashes(REPEAT_WINDOW) + rows.view(np.uint64) * GOLDEN_GAMMA
    )[starts]
    order = np.argsort(ngram_hashes)
    _, counts = find_runs(ngram_hashes[order])
    repeat_starts = starts[order[np.repeat(counts > 1, counts)]]
    is_repeated = np.zeros(len(rows), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(rows[is_repeated], minlength=len(words.counts))


def _nearest_reference(
    texts: pa.Array,
    lang_groups: Iterable[tuple[np.ndarray, _Reference]],
    major_refs: Iterable[_Reference],
    rules: QualityRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's class and word distances, and the larger distance-to-threshold ratio."""
    class_counts = _class_histograms(texts)
    words = Words(texts, ALPHANUMERIC, lower=True)
    tokens = words.strings()
    distances = np.full((2, len(texts)), np.nan)
    best_ratios = np.full(len(texts), np.nan)

    def update_nearest(rows: np.ndarray, reference: _Reference) -> None:
        class_shares = np.array(reference["class_shares"])
        word_shares = np.array(reference["word_shares"])
        common_words = pa.array(reference["words"], tokens.type)
        n_words = words.counts[rows]
        n_bins = len(word_shares)
        row_tokens = tokens.take(concat_ranges(words.offsets[rows], n_words))
        bin_ids = pc.index_in(row_tokens, common_words).fill_null(n_bins - 1)
        class_dist = jensen_shannon(class_counts[rows], class_shares)
        word_dist = jensen_shannon(
            _histograms(bin_ids.to_numpy(), n_words, n_bins), word_shares
        )
        ratios = np.maximum(
            rules.classes.usage(class_dist, class_counts[rows].sum(axis=1)),
            rules.words.usage(word_dist, n_words),
        )
        is_closer = ~(best_ratios[rows] <= ratios)
        best_ratios[rows[is_closer]] = ratios[is_closer]
        distances[:, rows[is_closer]] = class_dist[is_closer], word_dist[is_closer]

    for rows, reference in lang_groups:
        update_nearest(rows, reference)
    unmatched_rows = np.flatnonzero(~(best_ratios <= 1))
    for reference in major_refs if len(unmatched_rows) else ():
        update_nearest(unmatched_rows, reference)
    return distances, best_ratios


def _common_words(partial_counts: DataFrame) -> DataFrame:
    """Aggregate partial weighted counts into each language's top ``words`` and ``word_shares``."""
    # The per-language subtotal row has a null word and ranks first.
    counts = partial_counts.groupingSets(
        [["lang", "word"], ["lang"]], "lang", "word"
    ).agg(F.sum("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    word_entry = F.when(F.isnotnull("word"), F.struct("rank", "word", "n"))
    weights = F.array_append("common.n", F.col("others"))
    return (
        counts.toDF("lang", "word", "n")
        .withColumn("rank", rank)
        .where((F.col("rank") <= COMMON_WORDS + 1) & (F.col("n") > 0))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(word_entry)),
            F.max("n"),
            F.max("n") - F.sum(word_entry["n"]),
        )
        .toDF("lang", "common", "total", "others")
        .select(
            "lang", "common.word", F.transform(weights, lambda n: n / F.col("total"))
        )
        .toDF("lang", "words", "word_shares")
    )


def _median_class_shares(documents: DataFrame) -> DataFrame:
    """Compute the median character class proportions for each language.

    Proportions are quantized, so each median needs at most one count per quantization step.
    """

    def quantize_shares(texts: pa.Array, langs: pa.Array) -> list:
        counts = _class_histograms(texts)
        rows = np.flatnonzero(counts.any(axis=1))
        steps = np.rint(
            _SHARE_STEPS * counts[rows] / counts[rows].sum(axis=1, keepdims=True)
        )
        return [
            langs.take(rows),
            to_list_array(np.full(len(rows), len(CLASSES)), steps.ravel()),
        ]

    schema = "lang string, steps array<double>"
    per_step = (
        summarize_texts(documents, quantize_shares, schema, "text", F.col("lang"))
        .select("lang", F.posexplode("steps").alias("class", "step"))
        .groupBy("lang", "class", "step")
        .count()
    )
    per_class = per_step.groupBy("lang", "class").agg(
        F.percentile("step", 0.5, F.col("count")).alias("median"),
        F.sum("count").alias("documents"),
    )
    medians = F.sort_array(F.collect_list(F.struct("class", "median")))["median"]
    shares = F.transform(
        "medians", lambda median: median / F.greatest("total", F.lit(1))
    )
    return (
        per_class.where(F.col("documents") >= MIN_LANGUAGE_DOCUMENTS)
        .groupBy("lang", "documents")
        .agg(medians.alias("medians"), F.sum("median").alias("total"))
        .select("lang", "documents", shares.alias("class_shares"))
    )


def _class_histograms(texts: pa.Array) -> np.ndarray:
    characters, lengths = code_points(texts)
    unique_codes = np.flatnonzero(np.bincount(characters))
    class_lookup = np.zeros(unique_codes.max(initial=0) + 1, np.uint8)
    class_lookup[unique_codes] = [_character_class(chr(code)) for code in unique_codes]
    return _histograms(class_lookup[characters], lengths, len(CLASSES))


def _histograms(items: np.ndarray, lengths: np.ndarray, n_bins: int) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(lengths)) * n_bins, lengths) + items
    return np.bincount(flat_indices, minlength=len(lengths) * n_bins).reshape(
        -1, n_bins
    )


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category in ("Lu", "Lt"):
        return CAPITAL
    if category[0] in "LMN":
        return PLAIN
    if category[0] == "S" or character in SYMBOLS:
        return SIGN
    return PUNCTUATION if category[0] == "P" else UNPRINTABLE
