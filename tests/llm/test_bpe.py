"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import heapq
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
import tiktoken

from stratamart.llm.bpe import Vocabulary, decode_ids, encode_texts, load_vocabulary
from stratamart.llm.queries import VOCABULARY, bpe_round_trip
from stratamart.llm.rank_queue import RankQueue
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, sorted_rows


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(VOCABULARY)


def test_rank_queue_pop_order_matches_heapq():
    rng = Random(6)
    queue = RankQueue(300_000)
    heap = []
    for position in range(3_000):
        rank = rng.choice([0, 63, 64, 4_095, 4_096, 299_999, rng.randrange(300_000)])
        queue.push(np.array([rank, 300_000]), np.array([position, -1]))
        heapq.heappush(heap, (rank, position))
        while heap and (rng.random() < 0.3 or position == 2_999):
            rank, positions = queue.pop()
            for popped in sorted(positions):
                assert (rank, popped) == heapq.heappop(heap)
    assert not queue


def test_matches_tiktoken_on_sample_documents(spark, medium_data, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for row in stored(medium_data, "documents"):
        token_ids = encode(row["text"])
        hash_inputs = ",".join(map(str, token_ids)), row["text"]
        digests = [sha256(text.encode()).hexdigest() for text in hash_inputs]
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert sorted_rows(bpe_round_trip(spark, medium_data)) == sorted_rows(expected)


def test_matches_tiktoken_on_long_pre_tokens_and_random_characters(vocabulary):
    rng = Random(7)
    texts = ["a" * 200_001, "ab" * 50_000, "".join(rng.choices("etaoinsh", k=200_000))]
    alphabet = "ab's1 \n\t\r\x00\x1c\x85\u00a0\u2028é中٣²🙂.<|>"
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(2_000)]
    assert vocabulary.encode(texts).to_pylist() == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    # In this vocabulary "a" and "1" merge with any byte that follows in the same pre-token.
    tokens = [
        prefix + bytes([byte]) for prefix in (b"", b"a", b"1") for byte in range(256)
    ]
    probe_vocab = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    encode = make_tiktoken_encoder(probe_vocab)
    for start in range(0, len(characters), 1 << 16):
        text = "".join(
            f"a{char}\n1{char}\n" for char in characters[start : start + (1 << 16)]
        )
        assert np.array_equal(probe_vocab.encode([text]).values, encode(text))


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_when_merges_create_lower_rank_pairs(seed):
    rng = Random(seed)
    tokens = [
        bytes(letters)
        for length in (2, 3, 4)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 20)
    shuffled_vocab = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("aaabb ", k=rng.randrange(60))) for _ in range(100)]
    assert shuffled_vocab.encode(texts).to_pylist() == list(
        map(make_tiktoken_encoder(shuffled_vocab), texts)
    )


def test_edge_case_texts_round_trip_without_shuffle(spark, vocabulary):
    texts = 2 * [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    decoded = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    assert "Exchange" not in get_physical_plan(decoded)
    result = collect_by_id(decoded)
    encode = make_tiktoken_encoder(vocabulary)
    for doc_id, text in enumerate(texts):
        assert result[doc_id]["token_ids"] == encode(text or "")
        assert result[doc_id]["decoded"] == (text or "").encode()


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    a_id = vocabulary.ranks[b"a"]
    id_lists = [[a_id, a_id], None, [a_id, None], [-1], [a_id, 10**6], [], [a_id]]
    df = make_df(
        spark, "doc_id int, token_ids array<int>", enumerate(id_lists)
    ).coalesce(1)
    decoded = sorted_rows(decode_ids(df, vocabulary).select("doc_id", "decoded"))
    assert [row[1] for row in decoded] == [b"aa", None, None, None, None, b"", b"a"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
