"""Byte-level BPE encoding and decoding using a token rank file. Neither requires a shuffle.

The distinct pre-tokens in a batch of texts form one doubly linked list of symbols. Every mergeable
adjacent pair is queued in a ``RankQueue``, and the lowest-rank bucket is merged in one step. A
merge updates only its two neighbours, so a million-byte pre-token costs about as much per byte as
a short word.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.llm.arrays import to_list_array, lengths_to_offsets, find_runs
from stratamart.llm.frames import (
    MAX_UNSLICED_BATCH_BYTES,
    limit_arrow_batches,
    with_text_fields,
)
from stratamart.llm.rank_queue import RankQueue

# Pre-tokenizer for 50k byte-level vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers assigned after Unicode 16. tiktoken treats them as symbols when splitting.
_NEWER_LETTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# The leading range is a cheap prefilter that lets the search skip most characters.
_NEWER_LETTER = re.compile(
    f"[{_NEWER_LETTERS[0]}-{_NEWER_LETTERS[-1]}](?<=[{_NEWER_LETTERS}])"
)
_NONCHARACTER = "\uffff"


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge order."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.no_token = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(self.no_token + 1)), pa.binary()
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs, merged_ids = zip(*merges, (np.iinfo(np.int64).max, self.no_token))
        self._pairs = np.array(pairs, np.int64)
        self._merged = np.array(merged_ids, np.int32)

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token id for each pair, or ``no_token`` if it cannot be merged."""
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], self.no_token
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokens, indices, text_offsets = _pre_tokenize(texts, self.pattern)
        encoded = _SymbolList(self, pre_tokens).merge_all().take(indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat = ids.flatten().fill_null(self.no_token).to_numpy()
        tokens = self._tokens.take(
            np.where(flat < 0, self.no_token, flat.clip(max=self.no_token))
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(lengths, tokens), b""), None
        )


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a file of base64 tokens and their ranks from ``directory`` (default: TOKENIZER_DIR)."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    entries = (line.split() for line in lines if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add or replace a ``token_ids`` column with the untruncated encoding of each text.

    No special tokens are used. Null or empty text yields an empty list. Rank ties are broken by
    merging the leftmost pair first. Duplicate rows are preserved and get identical ids, and empty
    input returns no rows.
    """
    return with_text_fields(
        documents,
        lambda texts: [vocabulary.encode(texts.to_pylist())],
        "token_ids array<int>",
        text,
        slice_bytes=MAX_UNSLICED_BATCH_BYTES,
    )


def decode_ids(
    encoded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add or replace a ``decoded`` column with the bytes decoded from each row's token ids.

    The result is null if the list or any of its ids is null, or if an id is out of vocabulary.
    """

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    limit_arrow_batches(encoded.sparkSession)
    return encoded.withColumn("decoded", decode_udf(ids))


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids`` to use one Python worker per task instead of two."""

    def encode_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts.to_pylist())
        return [ids, vocabulary.decode(ids)]

    schema = "token_ids array<int>, decoded binary"
    return with_text_fields(
        documents, encode_decode, schema, text, slice_bytes=MAX_UNSLICED_BATCH_BYTES
    )


def _pre_tokenize(
    texts: Sequence[str], pattern: str
) -> tuple[list[bytes], np.ndarray, list[int]]:
    """Return the distinct pre-tokens, a flat array of indices into them, and per-text offsets."""
    splitter = regex.compile(pattern)
    piece_to_id = defaultdict(itertools.count().__next__)
    indices, text_offsets = array("i"), [0]
    for text in texts:
        indices.extend(map(piece_to_id.__getitem__, _split(text, splitter)))
        text_offsets.append(len(indices))
    return (
        [piece.encode() for piece in piece_to_id],
        np.frombuffer(indices, np.intc),
        text_offsets,
    )


def _split(text: str, splitter: regex.Pattern) -> list[str]:
    if text.isascii() or not _NEWER_LETTER.search(text):
        return splitter.findall(text, concurrent=False)
    matches = splitter.finditer(
        _NEWER_LETTER.sub(_NONCHARACTER, text), concurrent=False
    )
    return [text[match.start() : match.end()] for match in matches]


class _SymbolList:
    """A linked list of symbols, with unmergeable separators between pre-tokens."""

    def __init__(self, vocabulary: Vocabulary, pieces: Sequence[bytes]):
        self.vocabulary = vocabulary
        self.none = no_token = vocabulary.no_token
        # A pre-token that is already in the vocabulary starts as a single symbol.
        piece_ids = [vocabulary.ranks.get(piece, no_token) for piece in pieces]
        pieces = [
            piece if token == no_token else b"?"
            for piece, token in zip(pieces, piece_ids)
        ]
        self.gaps = lengths_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        )
        data = np.frombuffer(b" ".join([b"", *pieces, b""]), np.uint8)
        self.token = vocabulary.byte_ids[data]
        self.token[self.gaps] = no_token
        piece_ids = np.array(piece_ids, np.int32)
        self.token[self.gaps[:-1][piece_ids != no_token] + 1] = piece_ids[
            piece_ids != no_token
        ]

        positions = np.arange(len(data), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        byte_pairs = vocabulary.merged(
            vocabulary.byte_ids[:, None], vocabulary.byte_ids
        )
        self.pair = byte_pairs[data, np.roll(data, -1)]
        self.pair[self.gaps] = self.pair[self.gaps - 1] = no_token
        self.queue = RankQueue(no_token)
        self.queue.push(self.pair, positions)

    def merge_all(self) -> pa.ListArray:
        """Apply merges until none remain, and return the token ids of each pre-token."""
        while self.queue:
            rank, positions = self.queue.pop()
            candidates = positions[self.pair[positions] == rank]
            if len(candidates):
                candidates.sort()
                self._merge(rank, candidates)
        remaining = np.flatnonzero(self.token != self.none)
        return to_list_array(
            np.diff(np.searchsorted(remaining, self.gaps)), self.token[remaining]
        )

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        positions = self._without_overlaps(candidates)
        left_ranks, right_ranks = self._new_pairs(rank, positions)
        adjacent = (self.next[self.next[positions[:-1]]] == positions[1:]).nonzero()[0]
        adjacent_rank = (
            self.vocabulary.merged(rank, rank) if len(adjacent) else self.none
        )
        if min(left_ranks.min(), right_ranks.min(), adjacent_rank) < rank:
            # A new pair takes priority over the rest of this bucket, so merge once per pre-token.
            run_starts, _ = find_runs(np.searchsorted(self.gaps, candidates))
            positions = candidates[run_starts]
            deferred = np.delete(candidates, run_starts)
            self.queue.push(self.pair[deferred], deferred)
            left_ranks, right_ranks = self._new_pairs(rank, positions)
        else:
            right_ranks[adjacent] = adjacent_rank

        before = self.previous[positions]
        removed = self.next[positions]
        after = self.next[removed]
        self.token[positions], self.next[positions], self.previous[after] = (
            rank,
            after,
            positions,
        )
        self.pair[before], self.pair[positions] = left_ranks, right_ranks
        self.token[removed] = self.pair[removed] = self.none
        changed = np.concatenate([before, positions])
        self.queue.push(self.pair[changed], changed)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, from the left, in each run of overlapping pairs (e.g. "aaaaa")."""
        overlaps = self.next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return positions[(index - run_start) % 2 == 0]

    def _new_pairs(
        self, rank: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks of the left and right pairs that a merge at each position would form."""
        return (
            self.vocabulary.merged(self.token[self.previous[positions]], rank),
            self.vocabulary.merged(rank, self.token[self.next[self.next[positions]]]),
        )
