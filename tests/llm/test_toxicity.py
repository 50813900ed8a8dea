"""Tests that the toxicity classifier generalizes to held-out documents."""

from collections import Counter
from random import Random
from zlib import crc32

import pyarrow as pa
import pytest

from stratamart.llm import toxicity
from stratamart.llm.queries import toxicity_model, toxicity_scores
from stratamart.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults.
INSULTS = ["blorkface", "snivelwump", "grubnoxious"]


def held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_id(toxicity_scores(spark, data_dir))
    assert len(scores) == len(stored(data_dir, "documents"))
    for doc_id, row in scores.items():
        assert (row["held_out"], row["predicted"]) == (
            held_out(doc_id),
            row["score"] >= 0.5,
        )
    test_labels = [
        label for label in stored(data_dir, "labels") if held_out(label["doc_id"])
    ]
    confusion_matrix = Counter(
        (label["toxic"], scores[label["doc_id"]]["predicted"]) for label in test_labels
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_detects_insults_in_variants_and_long_texts_without_overfitting_to_duplicates(
    spark,
):
    rng = Random(13)
    texts = [
        generate_text(rng, 60) + f" {INSULTS[i % 3]}" * (i % 4 == 0) for i in range(400)
    ]
    texts += 200 * [f"{generate_text(rng, 60)} daffodil {INSULTS[0]}"]
    labels = [(i, int(i % 4 == 0 or i >= 400)) for i in range(600)]
    labels += [(0, 0), (1, None), (None, 1)]
    df = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), "toxic", "family"
    )
    labels += [(600 + i, 0) for i in range(len(EDGE_CASE_TEXTS))]
    model = train_toxicity(df, make_df(spark, LABELS_SCHEMA, labels))

    toxic = ["You BLORKFACES!", f"{generate_text(rng, 50_000)} snivelwump"]
    clean = ["daffodil", generate_text(rng, 50_000), *2 * EDGE_CASE_TEXTS]
    scores = collect_by_id(
        score_toxicity(
            with_conflicting_columns(documents(spark, toxic + clean), "score"), model
        )
    )
    assert [scores[doc_id]["predicted"] for doc_id in sorted(scores)] == [1, 1] + [
        0
    ] * len(clean)
    assert all(0 <= row["score"] <= 1 for row in scores.values())


@pytest.mark.parametrize("at_once", [1, 7, 64])
def test_chunking_long_words_preserves_all_ngrams(monkeypatch, at_once):
    words = ["a", "".join(Random(3).choices("abcä日", k=500)), "abc", "x" * 70]

    def collect_chunks():
        return [
            list(zip(*chunk)) for chunk in toxicity._iter_ngram_hashes(pa.array(words))
        ]

    (unchunked,) = collect_chunks()
    expected_counts = Counter(
        (word, f" {word} "[start : start + length])
        for word in words
        for length in toxicity.NGRAM_LENGTHS
        for start in range(len(word) + 3 - length)
    )
    assert sorted(Counter(unchunked).values()) == sorted(expected_counts.values())
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", at_once)
    assert Counter(ngram for chunk in collect_chunks() for ngram in chunk) == Counter(
        unchunked
    )
    assert max(map(len, collect_chunks())) <= at_once * len(toxicity.NGRAM_LENGTHS)


def test_held_out_labels_do_not_leak_into_training(spark):
    texts = [INSULTS[0] + f" {i}" if held_out(i) else f"fine {i}" for i in range(300)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(i, int(held_out(i))) for i in range(300)]
    )
    assert len(toxicity_model(documents(spark, texts), labels_df).grams) == 0


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["a", None], []), (["a", None], [(0, 0)])]
)
def test_predicts_non_toxic_without_positive_examples(spark, texts, labels):
    df = documents(spark, texts)
    scored_df = score_toxicity(
        df, train_toxicity(df, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * len(texts)
