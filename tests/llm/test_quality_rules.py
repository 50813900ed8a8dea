"""Tests that counts match pure Python and language distances tell low-quality text from prose."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from stratamart.llm import quality_rules
from stratamart.llm.quality_rules import (
    jensen_shannon,
    evaluate_quality,
    fit_language_references,
)
from stratamart.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    STOPWORDS,
    collect_by_id,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_physical_plan, settings


def reference_counts(text):
    text, words = text or "", words_of(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in text.split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_jensen_shannon_matches_hand_computed_distances():
    distances = jensen_shannon(
        np.array([[4, 0], [0, 9], [3, 3], [0, 0]]), np.array([1.0, 0.0])
    )
    uniform_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert distances == pytest.approx([0, 1, uniform_distance, math.nan], nan_ok=True)


def test_sample_documents_match_reference_counts_and_quality_labels(spark, medium_data):
    verdicts = collect_by_id(quality_verdicts(spark, medium_data))
    for document in stored(medium_data, "documents"):
        assert (
            reference_counts(document["text"]).items()
            <= verdicts[document["doc_id"]].items()
        )
    assert not any(row["kept"] and row["base_failed"] for row in verdicts.values())
    labels = stored(medium_data, "labels")
    labelled = [(label["quality"], verdicts[label["doc_id"]]) for label in labels]
    confusion_matrix = Counter(
        (quality, row["kept"]) for quality, row in labelled if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_rejects_low_quality_texts_despite_contaminated_reference_corpus(spark):
    rng = Random(8)
    english, german = (
        [generate_text(rng, 200, lang) for _ in range(30)] for lang in ("en", "de")
    )
    # Synthetic low-quality texts: all caps, symbol-heavy, a keyword list and a numeric table.
    all_caps, symbol_heavy = english[0].upper(), english[1].replace(" ", "### ")
    keywords = " ".join(w for w in generate_text(rng, 400).split() if len(w) > 5)
    numeric = " ".join(str(rng.randrange(10**5)) for _ in range(300))
    cases = [
        *[(text, "en", True) for text in english],
        *[(text, "de", True) for text in german],
        *[
            (text, "en", False)
            for text in [all_caps, keywords, numeric, *15 * [symbol_heavy]]
        ],
        *[
            (german[1], None, True),
            (english[2], "xx", True),
            (symbol_heavy, None, False),
        ],
        (german[0], "en", True),
        (generate_text(rng, 12).upper(), "en", True),
    ]
    texts, langs, expected = zip(*cases)
    docs = documents(spark, texts, langs)
    references = fit_language_references(docs)
    references_by_lang = collect_by_id(references, "lang")
    assert sorted(references_by_lang) == ["de", "en"]
    assert set(references_by_lang["de"]["words"][:8]) == set(STOPWORDS["de"].split())
    verdicts = collect_by_id(evaluate_quality(docs, references))
    assert tuple(verdicts[doc_id]["kept"] for doc_id in range(len(cases))) == expected


@pytest.mark.parametrize("broadcast", [True, False])
def test_fits_reference_for_rarest_of_over_1000_languages(
    spark, monkeypatch, broadcast
):
    rng = Random(9)
    # 1,100 synthetic language labels on English texts; German has fewer documents than any of them.
    english = [generate_text(rng, 60) for _ in range(11)]
    cases = [(text, f"l{i}") for i in range(1_100) for text in english]
    cases += [(text, "en") for text in 3 * english]
    german = [generate_text(rng, 400, "de") for _ in range(10)]
    cases += [(text, "de") for text in german] + [(german[0], "l0")]
    docs = with_conflicting_columns(
        documents(spark, *zip(*cases)), "_reference", "words", "documents"
    )
    if not broadcast:
        monkeypatch.setattr(quality_rules, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        references = fit_language_references(docs)
        verdicts = evaluate_quality(docs, references)
        assert ("BroadcastHashJoin" in get_physical_plan(verdicts)) == broadcast
        assert [row.doc_id for row in verdicts.filter("NOT kept").collect()] == [
            len(cases) - 1
        ]
        assert (references.count(), verdicts.count()) == (1_102, len(cases))


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_edge_case_texts_with_and_without_enough_documents_for_reference(spark, copies):
    repetitive = ["a b\n\n \n\na b\r\na b\n \n<a> #1", "go go go go go go 1 2 3 4 5"]
    texts = copies * (EDGE_CASE_TEXTS + repetitive)
    docs = with_conflicting_columns(documents(spark, texts, [None]), "kept", "n_words")
    verdicts = collect_by_id(evaluate_quality(docs, fit_language_references(docs)))
    assert len(verdicts) == len(texts)
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= verdicts[doc_id].items()
        assert (verdicts[doc_id]["class_distance"] is None) == (copies == 1 or not text)
        assert (
            copies == 2 or verdicts[doc_id]["kept"] != verdicts[doc_id]["base_failed"]
        )
