"""Tests that Hamming nearest-neighbour search exactly matches a brute-force search."""

from random import Random

import pytest

from stratamart.llm.hamming_search import find_nearest_neighbours, binary_quantize
from stratamart.llm.queries import nearest_embeddings
from tests.llm.corpus import stored, with_conflicting_columns
from tests.support import make_df, sorted_rows

CODES_SCHEMA = "vec_id bigint, code binary"


def brute_force_search(rows, queries, k, exclude_own_id=True):
    def parse_codes(records):
        non_null_rows = [row for row in records if None not in row]
        return {
            (vec_id, int.from_bytes(code.ljust(16, b"\0"), "big"))
            for vec_id, code in non_null_rows
        }

    results, rows = [], parse_codes(rows)
    for query_id, query_code in parse_codes(queries):
        candidates = [row for row in rows if row[0] != query_id or not exclude_own_id]
        nearest = sorted(
            ((query_code ^ code).bit_count(), vec_id) for vec_id, code in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return sorted_rows(results)


def test_matches_brute_force_on_sample_embeddings(spark, medium_data):
    sign_bits = {
        row["vec_id"]: "".join("01"[value > 0] for value in row["embedding"])
        for row in stored(medium_data, "embeddings")
    }
    rows = [
        (vec_id, int(bits, 2).to_bytes(len(bits) // 8, "big"))
        for vec_id, bits in sign_bits.items()
    ]
    queries = [row for row in rows if row[0] % 100 == 0]
    assert sorted_rows(nearest_embeddings(spark, medium_data)) == brute_force_search(
        rows, queries, 10
    )


@pytest.mark.parametrize("n_bytes, exclude_own_id", [(3, True), (12, False)])
def test_handles_ties_clusters_and_skewed_codes(spark, n_bytes, exclude_own_id):
    rng = Random(9)
    hot_code = rng.randbytes(n_bytes)
    codes = [
        rng.choice([hot_code, rng.randbytes(1) + hot_code[1:], rng.randbytes(n_bytes)])
        for _ in range(1_500)
    ]
    rows = [
        *enumerate(codes),
        (0, codes[0]),
        (-1, None),
        (None, hot_code),
        (-2, b""),
        (-3, b"\xff"),
    ]
    queries = rows[:60] + rows[-5:]
    dfs = (
        with_conflicting_columns(make_df(spark, CODES_SCHEMA, data), "rank", "query_id")
        for data in (rows, queries)
    )
    neighbours = find_nearest_neighbours(
        *dfs, 7, exclude_own_id=exclude_own_id, block_rows=200
    )
    assert sorted_rows(neighbours) == brute_force_search(
        rows, queries, 7, exclude_own_id
    )


@pytest.mark.parametrize("n_rows, n_queries", [(2, 2), (0, 2), (2, 0)])
def test_handles_fewer_than_k_rows_and_empty_inputs(spark, n_rows, n_queries):
    complementary_rows = [(1, b"\x00\x00"), (2, b"\xff\xff")]
    rows = complementary_rows[:n_rows]
    queries = complementary_rows[:n_queries]
    neighbours = find_nearest_neighbours(
        make_df(spark, CODES_SCHEMA, rows), make_df(spark, CODES_SCHEMA, queries), 3
    )
    assert sorted_rows(neighbours) == brute_force_search(rows, queries, 3)


def test_binary_quantize_handles_edge_case_vectors(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0], None, [], 9 * [0.5]]
    df = make_df(
        spark, "vec_id int, embedding array<float>", enumerate(vectors)
    ).coalesce(1)
    codes = sorted_rows(df.select("vec_id", binary_quantize("embedding")))
    assert [code for _, code in codes] == [b"\x84", None, None, b"\xff\x80"]
