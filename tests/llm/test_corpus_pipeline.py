"""Tests that each stage filters only the expected documents and the pipeline runs end to end."""

from collections import Counter
from hashlib import sha256
from random import Random

import corpus_pipeline
from stratamart.llm.tables import CORPUS_TABLES
from stratamart.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    make_overlapping_texts,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_mixing import reference_targets
from tests.support import make_df, sorted_rows


def test_each_stage_filters_expected_documents(spark, tmp_path):
    rng = Random(14)
    clean = [generate_text(rng, rng.randint(100, 300)) for _ in range(120)] + [
        generate_text(rng, 9_000)
    ]
    # The toxic term and the low-quality texts are synthetic.
    toxic = [
        f"{generate_text(rng, 100)} blorkface {generate_text(rng, 50)}"
        for _ in range(40)
    ]
    low_quality = [
        clean[0].upper(),
        clean[1].replace(" ", " | "),
        clean[2] * 3,
        *EDGE_CASE_TEXTS,
    ]
    duplicates = [clean[3], clean[3], apply_random_edits(rng, clean[4], 2)]
    texts = clean + toxic + low_quality + duplicates
    labels = [(doc_id, None, int(texts[doc_id] in toxic)) for doc_id in range(150)]
    make_df(spark, CORPUS_TABLES["labels"], labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    sources = ["a", "b", "c", None]
    docs = documents(spark, texts, ["en", "en", None], sources)
    docs = with_conflicting_columns(
        docs, "predicted", "kept", "component_id", "copies", "token_ids"
    )

    stage_outputs, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        stage_outputs[name] = Counter(
            texts[row.doc_id] for row in docs.select("doc_id").collect()
        )

    assert stage_outputs["toxicity"] == Counter(clean + low_quality + duplicates)
    assert stage_outputs["quality"] == Counter(clean + duplicates)
    assert stage_outputs["near_duplicates"] == Counter(clean)
    by_source = {source: clean[i::4] for i, source in enumerate(sources)}
    sizes = {text: len(words_of(text)) for text in clean}
    targets = reference_targets(
        {
            source: sum(map(sizes.get, source_texts))
            for source, source_texts in by_source.items()
        }
    )
    for source, source_texts in by_source.items():
        sampled_size = sum(
            sizes[text] * stage_outputs["mixing"][text] for text in source_texts
        )
        assert abs(sampled_size - targets[source]) < max(map(sizes.get, source_texts))
    assert max(stage_outputs["mixing"].values()) == 2
    assert stage_outputs["bpe"] == stage_outputs["mixing"]
    for row in docs.collect():
        assert row.n_tokens == len(row.token_ids)
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()


def test_deduplication_drops_only_variants_above_similarity_threshold(spark, tmp_path):
    text, above_threshold, below_threshold = make_overlapping_texts(20, 30)
    stage = dict(corpus_pipeline.STAGES)["near_duplicates"]
    deduplicated = stage(
        spark, documents(spark, [text, above_threshold, below_threshold]), str(tmp_path)
    )
    assert sorted_rows(deduplicated.select("doc_id", "text")) == [
        (0, text),
        (2, below_threshold),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    for table in ("documents", "labels"):
        make_df(spark, CORPUS_TABLES[table], []).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
