"""License detection using a positional inverted index of rare words. Texts are never shuffled.

Each template is indexed by its words with the highest inverse document frequency (IDF), using just
enough of them that every match must contain at least one (prefix filtering). Each index hit yields
a candidate start position. A candidate matches if enough of the template's words occur near their
expected offsets and every key phrase occurs there verbatim.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from stratamart.llm.frames import summarize_texts, with_text_fields
from stratamart.llm.license_templates import TEMPLATES, Template
from stratamart.llm.words import ALPHANUMERIC, Words

MIN_COVERAGE = 0.8
# Allow one position of misalignment per this many template words.
WORDS_PER_SHIFT = 8

_LOOKUP_BATCH_SIZE = 1 << 20
_MATCHES_SCHEMA = (
    "n_words bigint, matches array<struct<"
    "label: string, template: int, start: bigint, stop: bigint, coverage: double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    text: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each full text and add ``n_words`` and all license ``matches``, sorted by start.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
    match contains the ``label`` and index of its ``template``, the zero-based word range from
    ``start`` to ``stop`` (exclusive), and ``coverage``, the fraction of template words matched.

    A null or empty text has no words and no matches. Duplicate rows are preserved and get identical
    matches, empty input returns no rows, and existing columns with either name are overwritten.
    """
    if not templates:
        raise ValueError("There must be at least one template")
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    vocabulary = pa.array(vocabulary, pa.large_string())
    idf = _inverse_document_frequencies(documents, text, vocabulary)
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary.to_pylist())}
    index = _InvertedIndex(
        [
            _EncodedTemplate(template, word_to_id, min_coverage)
            for template in templates
        ],
        idf,
    )
    labels = pa.array([template.label for template in templates], pa.string())

    def scan_batch(texts: pa.Array) -> list:
        batch = _EncodedBatch(texts, vocabulary)
        rows, template_ids, starts, stops, coverage = index.matches(batch)
        matches = pa.StructArray.from_arrays(
            [
                labels.take(template_ids),
                template_ids.astype(np.int32),
                starts,
                stops,
                coverage,
            ],
            ["label", "template", "start", "stop", "coverage"],
        ).take(np.lexsort((template_ids, starts, rows)))
        return [
            batch.counts,
            to_list_array(np.bincount(rows, minlength=len(texts)), matches),
        ]

    return with_text_fields(documents, scan_batch, _MATCHES_SCHEMA, text)


def _inverse_document_frequencies(
    documents: DataFrame, text: str, vocabulary: pa.Array
) -> np.ndarray:
    """Compute the corpus IDF of each vocabulary word. The last count is the document total."""
    vocab_size = len(vocabulary)

    def count_documents(texts: pa.Array) -> list:
        rows, _, word_ids = _EncodedBatch(texts, vocabulary).occurrences(
            np.ones(vocab_size, bool)
        )
        seen = np.unique(rows * vocab_size + word_ids) % vocab_size
        return [
            np.arange(vocab_size + 1),
            np.append(np.bincount(seen, minlength=vocab_size), len(texts)),
        ]

    partial_counts = summarize_texts(
        documents, count_documents, "word bigint, documents bigint", text
    )
    counts = np.ones(vocab_size + 1)
    for word_id, total in (
        partial_counts.groupBy("word").agg(F.sum("documents")).collect()
    ):
        counts[word_id] += total
    return np.log(counts[-1] / counts[:-1])


class _EncodedBatch:
    """A batch of texts encoded as vocabulary IDs, with -1 for out-of-vocabulary words."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words = Words(texts, ALPHANUMERIC, lower=True)
        self.counts = words.counts
        self.offsets = words.offsets
        self.words = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()

    def occurrences(
        self, vocab_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, position and word ID of each occurrence of a word in ``vocab_mask``."""
        indices = np.flatnonzero((self.words >= 0) & vocab_mask[self.words])
        rows = np.searchsorted(self.offsets, indices, "right") - 1
        return rows, indices - self.offsets[rows], self.words[indices]

    def windows(self, rows: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Return ``width`` word IDs from each start, padded with -1 outside the text."""
        positions = starts[:, None] + np.arange(width)
        in_bounds = (positions >= 0) & (positions < self.counts[rows, None])
        return np.where(
            in_bounds,
            self.words[(self.offsets[rows, None] + positions) * in_bounds],
            -1,
        )


class _EncodedTemplate:
    """A template encoded as vocabulary IDs, with the spans of its key phrases."""

    def __init__(
        self, template: Template, word_to_id: Mapping[str, int], min_coverage: float
    ):
        words = _tokenize(template.text)
        self.words = np.array([word_to_id[word] for word in words], np.int64)
        self.phrases = [
            _find_phrase_span(p, words) for p in template.key_phrases or [template.text]
        ]
        self.slack = len(words) // WORDS_PER_SHIFT if template.key_phrases else 0
        self.needed = max(1, math.ceil(min_coverage * len(words)))

    def rare_positions(self, idf: np.ndarray) -> np.ndarray:
        """Return the positions of just enough highest-IDF words that every match contains one.

        A match must contain every key phrase word and can omit only a limited number of the rest.
        """
        rarest_first = np.argsort(-idf[self.words], kind="stable")
        is_required = np.isin(
            rarest_first, [position for span in self.phrases for position in span]
        )
        return rarest_first[
            : min(is_required.argmax(), len(self.words) - self.needed) + 1
        ]

    def verify(
        self, batch: _EncodedBatch, rows: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the matched word count per candidate, or 0 if rejected. Expects sorted input."""
        n_matched, n_exact = np.zeros((2, len(starts)), np.int64)
        cost = np.full(len(starts), len(self.words) * (2 * self.slack + 1))
        for chunk in slices_by_weight(cost, _LOOKUP_BATCH_SIZE):
            n_matched[chunk], n_exact[chunk] = self._align(
                batch, rows[chunk], starts[chunk]
            )

        # Deduplicate candidates whose slack ranges overlap, keeping the best-aligned one.
        valid = np.flatnonzero(n_matched >= self.needed)
        is_new_group = np.diff(rows[valid], prepend=-1) != 0
        is_new_group |= np.diff(starts[valid], prepend=0) > 2 * self.slack
        best = valid[
            np.lexsort((-n_exact[valid], np.cumsum(is_new_group)))[is_new_group]
        ]
        return n_matched * np.bincount(best, minlength=len(n_matched))

    def _align(
        self, batch: _EncodedBatch, rows: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count words matched within the slack (0 if a key phrase is missing) and at zero shift."""
        length = len(self.words)
        context = batch.windows(rows, starts - self.slack, length + 2 * self.slack)
        is_match = (
            np.lib.stride_tricks.sliding_window_view(context, length, axis=1)
            == self.words
        )
        phrase_matches = [
            is_match[:, :, span].all(axis=2).any(axis=1) for span in self.phrases
        ]
        n_matched = is_match.any(axis=1).sum(axis=1) * np.all(phrase_matches, axis=0)
        return n_matched, is_match[:, self.slack].sum(axis=1)


class _InvertedIndex:
    """An index from each rare word to its postings list of (template, position) pairs."""

    def __init__(self, templates: Sequence[_EncodedTemplate], idf: np.ndarray):
        self.wordings = templates
        self.lengths = np.array([len(template.words) for template in templates])
        postings = sorted(
            (template.words[position], template_id, position)
            for template_id, template in enumerate(templates)
            for position in template.rare_positions(idf)
        )
        word_ids, self.templates, self.positions = np.array(postings).T
        self.sizes = np.bincount(word_ids, minlength=len(idf))

    def matches(self, batch: _EncodedBatch) -> list[np.ndarray]:
        """Return the row, template ID, start, stop and coverage of every match."""
        rows, positions, word_ids = batch.occurrences(self.sizes > 0)
        n_postings = self.sizes[word_ids]
        posting_indices = concat_ranges(
            lengths_to_offsets(self.sizes)[word_ids], n_postings
        )
        starts = np.repeat(positions, n_postings) - self.positions[posting_indices]
        candidates = [
            self.templates[posting_indices],
            np.repeat(rows, n_postings),
            starts,
        ]
        template_ids, rows, starts = np.unique(candidates, axis=1)

        n_matched = np.zeros(len(template_ids), np.int64)
        for first, count in zip(*find_runs(template_ids)):
            run = slice(first, first + count)
            n_matched[run] = self.wordings[template_ids[first]].verify(
                batch, rows[run], starts[run]
            )
        lengths = self.lengths[template_ids]
        stops = np.minimum(starts + lengths, batch.counts[rows])
        columns = rows, template_ids, np.maximum(starts, 0), stops, n_matched / lengths
        return [column[n_matched > 0] for column in columns]


def _tokenize(text: str) -> list[str]:
    return Words(pa.array([text]), ALPHANUMERIC, lower=True).strings().to_pylist()


def _find_phrase_span(phrase: str, words: list[str]) -> range:
    phrase_words = _tokenize(phrase)
    for start in range(len(words) if phrase_words else 0):
        if words[start : start + len(phrase_words)] == phrase_words:
            return range(start, start + len(phrase_words))
    raise ValueError(
        f"The key phrase {phrase!r} has no words, or is not part of its template"
    )
