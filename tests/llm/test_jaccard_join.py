"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from stratamart.llm.jaccard_join import drop_near_duplicates, jaccard_join
from stratamart.llm.jaccard_tiles import tile_links
from stratamart.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_text,
    stored,
    make_overlapping_texts,
    with_conflicting_columns,
    words_of,
)
from tests.support import sorted_rows


def brute_force_clusters(texts, percent=75, width=5):
    tokenized = [words_of(ascii_lower(text)) for text in texts]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    components, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted([components[a], components[b]])
            components = (
                [low if c == high else c for c in components]
                if low < high
                else components
            )
    return list(zip(range(len(texts)), map(len, shingles), components, link_counts))


def test_matches_brute_force_on_sample_documents(spark, medium_data):
    texts = [row["text"] for row in stored(medium_data, "documents")]
    assert sorted_rows(
        near_duplicate_components(spark, medium_data)
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("count_links", [True, False])
def test_handles_dense_clusters_chains_shared_prefixes_and_edge_cases(
    spark, count_links
):
    rng = Random(3)
    cluster_base = generate_text(rng, 90)
    shared_prefix = generate_text(rng, 60)
    chain = [generate_text(rng, 80)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *chain,
        *200 * [chain[30]],
        *[apply_random_edits(rng, cluster_base, rng.randint(0, 4)) for _ in range(250)],
        *[
            f"{shared_prefix} {generate_text(rng, rng.randint(0, 20))}"
            for _ in range(80)
        ],
        *2 * EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1].upper() + " and a tail",
        *["a b c", "A\tB  C", "a b c d", "é", "É"],
        *["p q r s t u v", "p q r s t u v w", "p q r s t u"],
    ]
    rng.shuffle(texts)
    docs = documents(spark, texts).repartition(5)
    joined = jaccard_join(docs, count_links=count_links, tile_sets=16)
    assert sorted_rows(joined) == [
        row if count_links else row[:3] for row in brute_force_clusters(texts)
    ]


@pytest.mark.parametrize("count_links", [True, False])
@pytest.mark.parametrize(
    "own_words", [[20, 30], 4 * [*range(20, 31)]], ids=["two", "many"]
)
def test_base_text_links_to_variants_that_do_not_match_each_other(
    spark, own_words, count_links
):
    texts = make_overlapping_texts(*own_words)
    expected = brute_force_clusters(texts)
    assert expected[1] == (1, 130, 0, 1)
    joined = jaccard_join(
        documents(spark, texts), count_links=count_links, tile_sets=32
    )
    assert sorted_rows(joined) == [row if count_links else row[:3] for row in expected]


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(15)
    tile_row_count = spark.sparkContext.accumulator(0)
    words = generate_text(rng, 300).split()
    edit_positions = [rng.sample(range(300), 2) for _ in range(3_000)]
    texts = [
        " ".join(
            f"own{doc_id}" if i in positions else word for i, word in enumerate(words)
        )
        for doc_id, positions in enumerate(edit_positions)
    ]

    def tile_links_spy(tile, similarity):
        tile_row_count.add(len(tile))
        return tile_links(tile, similarity)

    monkeypatch.setattr("stratamart.llm.jaccard_join.tile_links", tile_links_spy)
    joined = jaccard_join(documents(spark, texts), count_links=False, tile_sets=32)
    assert {row.component_id for row in joined.collect()} == {0}
    assert len(texts) < tile_row_count.value < 4 * len(texts)


def test_custom_shingle_width_and_threshold_on_small_vocabulary(spark):
    rng = Random(4)
    texts = [" ".join(rng.choices("abcdef", k=rng.randint(1, 14))) for _ in range(300)]
    joined = jaccard_join(documents(spark, texts), threshold=0.6, width=2)
    assert sorted_rows(joined) == brute_force_clusters(texts, percent=60, width=2)


def test_keeps_one_row_per_cluster_with_null_ids_and_duplicate_rows(spark):
    docs = documents(
        spark, ["same text", "Same text", "same text", "other", None, None, "x", "X"]
    )
    docs = docs.withColumn(
        "doc_id", F.when(~F.col("doc_id").isin(0, 6, 7), F.col("doc_id"))
    )
    docs = with_conflicting_columns(
        docs.union(docs), "size", "component_id", "_document", "stays", "count"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated.select("doc_id")) == [
        (None,),
        (1,),
        (3,),
        (4,),
        (4,),
        (5,),
        (5,),
    ]


def test_empty_input_returns_no_components(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
