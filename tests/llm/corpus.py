"""Synthetic texts and documents for testing the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.llm.tables import CORPUS_TABLES
from tests.support import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha",
    "de": "sch ein ung ich ü ä ge be zu au",
}
STOPWORDS = {
    "en": "the of and to a in is that",
    "de": "der die und den von das mit auf",
}

# Deliberate edge cases: null, empty, whitespace-only, non-ASCII, control characters and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÄÖ äö 日本語\u00a0テキスト 🙂\u2003x İ\u0085ß",
    "nul\x00in\x1cside \x7f",
    "x" * 30_000,
    " ".join(f"w{i % 7_001}" for i in range(250_000)),
]


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words mixed with the language's stopwords."""
    syllables = SYLLABLES[lang].split()
    stopwords = STOPWORDS[lang].split()
    words = [
        (
            rng.choice(stopwords)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[i : i + 12]) for i in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"e{rng.randrange(50)}"][
            : rng.randint(0, 3)
        ]
    return " ".join(words)


def make_overlapping_texts(*suffix_lengths: int) -> list[str]:
    """Return a 100-shingle text, then variants that add ten shared words and a unique suffix."""
    shared_words = [f"w{i}" for i in range(114)]
    suffixes = [
        [f"own{variant}x{i}" for i in range(n)]
        for variant, n in enumerate(suffix_lengths)
    ]
    return [
        " ".join(shared_words[:104]),
        *[" ".join(shared_words + suffix) for suffix in suffixes],
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    langs: Sequence[str | None] = ("en",),
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Build a documents DataFrame with IDs from 0, assigning languages and sources round-robin."""
    rows = [
        (doc_id, text, langs[doc_id % len(langs)], sources[doc_id % len(sources)], None)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, CORPUS_TABLES["documents"], rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a map column for each name, plus one whose name requires quoting."""
    return df.withColumns(
        {name: F.create_map(F.lit(1), F.lit(2)) for name in (*names, "a.b")}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    assert len(rows) == len({row[id_column] for row in rows})
    return {row[id_column]: row for row in rows}


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
