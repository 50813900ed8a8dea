"""Tests that the token ledger's incremental totals match a full recount of its current rows."""

from collections import Counter
from random import Random

from stratamart.llm.bpe import load_vocabulary
from stratamart.llm.queries import VOCABULARY
from stratamart.llm.token_ledger import (
    TokenLedger,
    bpe_counter,
    count_tokens,
    count_words,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_bpe import make_tiktoken_encoder
from tests.support import make_df, sorted_rows, stopped_before_publishing

COUNTS_SCHEMA = (
    "doc_id bigint, tokenizer string, source string, lang string, n_tokens bigint"
)


def reference_totals(rows):
    n_documents, n_tokens = Counter(), Counter()
    for _, tokenizer, source, lang, token_count in rows:
        n_documents[source, lang, tokenizer] += 1
        n_tokens[source, lang, tokenizer] += token_count or 0
    return sorted_rows(
        (*group, n_documents[group], n_tokens[group]) for group in n_documents
    )


def test_upserts_and_deletes_with_nulls_and_duplicates(spark, tmp_path):
    rng, ledger, live_rows = Random(5), TokenLedger(spark, str(tmp_path)), []
    doc_ids = [None, *range(25)]
    token_counts = [None, 0, 7, 2**40]
    column_values = [
        doc_ids,
        ["v1", "v2"],
        ["a", "b", None],
        ["en", None],
        token_counts,
    ]
    for batch_id in range(4):
        upserts = [tuple(map(rng.choice, column_values)) for _ in range(20)]
        upserts += upserts[:2]
        deletes = [(rng.choice(doc_ids),) for _ in range(6)] + [(999,)]
        upsert_keys = {row[:2] for row in upserts}
        live_rows = [
            row
            for row in live_rows
            if row[:2] not in upsert_keys and row[:1] not in deletes
        ] + upserts
        batch_dfs = make_df(spark, COUNTS_SCHEMA, upserts), make_df(
            spark, "doc_id bigint", deletes
        )
        assert ledger.commit(batch_id, *batch_dfs)
        if batch_id == 1:
            ledger.compact()
        assert sorted_rows(ledger.totals()) == reference_totals(live_rows)
    ledger.commit(4, deleted=make_df(spark, COUNTS_SCHEMA, live_rows))
    assert ledger.totals().collect() == []


def test_retried_batch_is_committed_exactly_once(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = make_df(spark, COUNTS_SCHEMA, [(1, "v", "a", "en", 3)])
    with stopped_before_publishing(ledger.log):
        ledger.commit(0, counts_df)
    assert ledger.totals().collect() == []
    assert ledger.commit(0, counts_df)
    assert ledger.commit(1, count_tokens(documents(spark, []), {"v": count_words}))
    assert not TokenLedger(spark, str(tmp_path)).commit(1, deleted=counts_df)
    assert sorted_rows(ledger.totals()) == [("a", "en", "v", 1, 3)]


def test_counts_edge_case_texts_with_each_tokenizer(spark):
    vocabulary = load_vocabulary(VOCABULARY)
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_tokens", "tokenizer"
    )
    counts_df = count_tokens(df, {"bpe": bpe_counter(vocabulary), "words": count_words})
    reference_tokenizers = {"bpe": make_tiktoken_encoder(vocabulary), "words": words_of}
    assert sorted_rows(counts_df.select("doc_id", "tokenizer", "n_tokens")) == [
        (doc_id, name, len(tokenize(text or "")))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        for name, tokenize in reference_tokenizers.items()
    ]
