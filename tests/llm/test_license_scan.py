"""Tests that the scan detects license names at any position and fuzzy-matches license notices."""

import re
from random import Random

import pytest

from stratamart.llm.license_scan import scan_licenses
from stratamart.llm.license_templates import NOTICES, Template
from stratamart.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import sorted_rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def plain_findings(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for phrase_words in [phrase.split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_detects_license_names_in_sample_random_and_edge_case_texts(
    spark, medium_data, tmp_path
):
    rng = Random(11)
    fragments = [
        "under the",
        "MIT_license",
        "CC",
        "by-nc",
        "Apache License,",
        "version\n2.0",
        "é",
    ]
    texts = [
        row["text"] for row in stored(medium_data, "documents")
    ] + 2 * EDGE_CASE_TEXTS
    texts += [
        " ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1_000)
    ]
    texts += ["cc by", "nc", "écc by nc", f"{EDGE_CASE_TEXTS[-1]} cc by nc"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings = sorted_rows(license_findings(spark, str(tmp_path)))
    assert [row[1:6] for row in findings] == list(map(plain_findings, texts))
    for *_, base_labels, labels, score in findings:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0.8 <= score <= 1 if labels else score == 0
    assert any("gpl-3" in row[6] for row in findings)


def test_notice_matching_tolerates_edits_outside_key_phrases(spark):
    rng = Random(12)
    mit = next(template.text for template in NOTICES if template.label == "mit")
    verbatim = [
        f"{generate_text(rng, 24)}\n# {notice.text}\n{generate_text(rng, 9)}"
        for notice in NOTICES
    ]
    reworded = mit.replace("any person", "any natural or legal person").replace(
        "copy", "print"
    )
    missing_first_word = mit.split(" ", 1)[1]
    altered_key_phrase = mit.replace("free of", "at a")
    texts = [
        *verbatim,
        reworded,
        missing_first_word,
        altered_key_phrase,
        mit[:90],
        f"{mit} {mit}",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "matches", "n_words")
    scanned = collect_by_id(scan_licenses(docs, NOTICES))
    matches = [scanned[doc_id]["matches"] for doc_id in range(len(texts))]
    for notice, doc_matches in zip(NOTICES, matches):
        assert [(m["label"], m["start"], m["coverage"]) for m in doc_matches] == [
            (notice.label, 24, 1)
        ]
    variant_matches = matches[len(verbatim) :]
    assert list(map(len, variant_matches)) == [1, 1, 0, 0, 2]
    assert 0.9 < variant_matches[0][0]["coverage"] < 1
    assert variant_matches[1][0]["start"] == 0


def test_raises_when_key_phrase_is_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(spark, ["a"]), [Template("x", "a b c", ("c b",))])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
