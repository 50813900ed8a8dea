"""Vectorized tokenization of text batches into words or characters."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratamart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)

# Word character classes: anything except ASCII whitespace, or anything except non-alphanumeric
# ASCII characters.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NON_SPACE}+")), F.lit(0)).cast(
        "bigint"
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    encoded = "".join(texts.to_pylist()).encode("utf-32-le")
    return np.frombuffer(encoded, "<u4"), pc.utf8_length(texts).to_numpy()


class Words:
    """The words of a text batch, indexed consecutively across texts. ``lower`` affects only A-Z."""

    def __init__(
        self, texts: pa.Array, char_class: str = NON_SPACE, lower: bool = False
    ):
        # Padding terminates the last word and makes an 8-byte read safe at any word start.
        data = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
        self._data = data.lower() if lower else data
        lookup_table = bytes(
            bool(re.match(char_class, chr(byte))) for byte in range(256)
        )
        in_word = np.frombuffer(data.translate(lookup_table), bool)
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self.offsets = np.searchsorted(self._edges[::2], text_starts)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        boundaries = np.append(self._edges, len(self._data))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges), pa.py_buffer(boundaries), pa.py_buffer(self._data)
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        starts = self._edges[::2]
        lengths = self._edges[1::2] - starts
        hashes = mix64(self._eight_bytes(starts, lengths)) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_chunks)
        chunks = self._eight_bytes(
            starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        chunk_hashes = mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return mix64(hashes)

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window of ``width`` words starting at each word, truncated at its text's end."""
        hashes = self.hashes()
        last_word_idx = self.offsets[1:][self.counts > 0] - 1
        windows = hashes
        for _ in range(width - 1):
            suffix_hashes = mix64(np.roll(windows, -1))
            suffix_hashes[last_word_idx] = 0
            windows = hashes + suffix_hashes
        return windows

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return strided_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
