"""Incrementally maintained token totals by source, language and tokenizer.

The ledger consists of a journal of signed per-document counts and a small totals table. Each batch
appends its new counts, retracts the journal entries of updated or deleted documents, and applies
both deltas to the totals. Text outside the batch is never reread.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratamart.llm.bpe import Vocabulary
from stratamart.llm.frames import MAX_UNSLICED_BATCH_BYTES, with_text_fields
from stratamart.llm.words import word_count
from stratamart.operators.joins import join_on
from stratamart.operators.rows import union_by_name
from stratamart.sources.tables import read_folders
from stratamart.sources.versions import VersionKind, VersionLog

# Takes a DataFrame with a ``text`` column and adds ``n_tokens``.
TokenCounter = Callable[[DataFrame], DataFrame]

MAX_PENDING_BATCHES = 32

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_MEASURES = ["n_documents", "n_tokens"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def count_words(documents: DataFrame) -> DataFrame:
    """Count whitespace-separated words. Implements ``TokenCounter``."""
    return documents.withColumn("n_tokens", word_count("text"))


def bpe_counter(vocabulary: Vocabulary) -> TokenCounter:
    """Return a ``TokenCounter`` for a byte-level BPE vocabulary."""
    return lambda documents: with_text_fields(
        documents,
        lambda texts: [vocabulary.encode(texts.to_pylist()).value_lengths()],
        "n_tokens bigint",
        "text",
        slice_bytes=MAX_UNSLICED_BATCH_BYTES,
    )


def count_tokens(
    documents: DataFrame, tokenizers: Mapping[str, TokenCounter]
) -> DataFrame:
    """Return one row with ``n_tokens`` per document and ``tokenizer`` version.

    Texts are never truncated, and null or empty texts have zero tokens. Duplicate rows are counted
    separately, extra columns are ignored, and empty input returns no rows.
    """
    texts = documents.select("doc_id", "source", "lang", "text")
    return union_by_name(
        counter(texts)
        .withColumn("tokenizer", F.lit(name))
        .select("doc_id", *_GROUP_KEYS, "n_tokens")
        for name, counter in tokenizers.items()
    )


class TokenLedger:
    """A token ledger stored under ``path``, initially empty. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = VersionLog(spark, path)

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``."""
        latest = self.log.latest()
        return self._read(_TOTALS_SCHEMA, [f"{latest.folder}/totals"] if latest else [])

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically and return whether it was new.

        Batch ids increase from 0. An id at or below the last committed one is a no-op, so retries
        and restarts are idempotent. Counts for the ids in ``deleted`` are removed for every
        tokenizer. Then ``counts``, as returned by ``count_tokens``, are upserted on ``doc_id`` and
        tokenizer, even if the source has changed.

        Null is a valid id, source or language. Duplicate rows in a batch are counted separately,
        but updated or deleted together. Deleting an unknown id has no effect. A group is dropped
        from the totals when its last document is removed.
        """
        if batch_id <= self.log.progress:
            return False
        empty_df = self._read(_ENTRIES_SCHEMA, [])
        counts, deleted = (empty_df if df is None else df for df in (counts, deleted))
        with self.log.publishing(VersionKind.APPEND, progress=batch_id) as folder:
            added = counts.select(
                "doc_id", *_GROUP_KEYS, F.lit(1), F.coalesce("n_tokens", F.lit(0))
            )
            added = self._write(added, _ENTRIES_SCHEMA, f"{folder}/added")
            removed = self._write(
                self._retractions(added, deleted), _ENTRIES_SCHEMA, f"{folder}/removed"
            )
            deltas = added.union(removed).drop("doc_id")
            self._write(
                _net(self.totals().union(deltas), _GROUP_KEYS),
                _TOTALS_SCHEMA,
                f"{folder}/totals",
            )
        if len(self.log.in_use()[1]) >= MAX_PENDING_BATCHES:
            self.compact()
        return True

    def compact(self) -> None:
        """Rewrite the journal, dropping entries that cancel out."""
        with self.log.publishing(VersionKind.COMPACTED) as folder:
            self._write(
                _net(self._journal(), ["doc_id", *_GROUP_KEYS]),
                _ENTRIES_SCHEMA,
                f"{folder}/added",
            )
            self._write(
                self._read(_ENTRIES_SCHEMA, []), _ENTRIES_SCHEMA, f"{folder}/removed"
            )
            self._write(self.totals(), _TOTALS_SCHEMA, f"{folder}/totals")

    def _retractions(self, added: DataFrame, deleted: DataFrame) -> DataFrame:
        """Return entries that negate the journal's counts for updated and deleted documents."""
        tombstones = deleted.select("doc_id", F.lit(None).alias("tokenizer"))
        changed_docs = (
            added.select("doc_id", "tokenizer")
            .union(tombstones)
            .groupBy("doc_id")
            .agg(F.collect_set("tokenizer"), F.max(F.isnull("tokenizer")))
            .toDF("doc_id", "recounted", "deleted")
        )
        existing = join_on(self._journal(), changed_docs, ["doc_id"], "inner")
        stale = existing.filter(
            F.col("deleted") | F.array_contains("recounted", F.col("tokenizer"))
        )
        net_counts = _net(stale, ["doc_id", *_GROUP_KEYS])
        return net_counts.withColumns(
            {measure: -F.col(measure) for measure in _MEASURES}
        )

    def _journal(self) -> DataFrame:
        snapshots, batches = self.log.in_use()
        folders = [
            f"{v.folder}/{subdir}"
            for v in snapshots + batches
            for subdir in ("added", "removed")
        ]
        return self._read(_ENTRIES_SCHEMA, folders)

    def _write(self, df: DataFrame, schema: str, folder: str) -> DataFrame:
        struct_type = StructType.fromDDL(schema)
        df.toDF(*struct_type.names).to(struct_type).write.parquet(folder)
        return self._read(schema, [folder])

    def _read(self, schema: str, folders: list[str]) -> DataFrame:
        return read_folders(self.spark, StructType.fromDDL(schema), folders)


def _net(entries: DataFrame, keys: list[str]) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        *[F.sum(measure).alias(measure) for measure in _MEASURES]
    )
    return sums.filter(F.col("n_documents") != 0)
