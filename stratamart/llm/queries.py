"""Queries that run each corpus operator with production settings on a full table in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.llm.bpe import load_vocabulary, round_trip
from stratamart.llm.hamming_search import find_nearest_neighbours, binary_quantize
from stratamart.llm.jaccard_join import jaccard_join
from stratamart.llm.license_scan import scan_licenses
from stratamart.llm.license_templates import NAMES, TEMPLATES
from stratamart.llm.mixing import document_sizes, plan_mixture, assign_cyclic_weights
from stratamart.llm.quality_rules import evaluate_quality, fit_language_references
from stratamart.llm.sharding import assign_shards, stored_size
from stratamart.llm.tables import read_corpus_table
from stratamart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from stratamart.llm.url_filter import ALLOW, BLOCK, apply_url_rules

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
FOLDS = 5
NEIGHBOURS = 10
QUERY_ID_STEP = 100
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return a manifest of document locations, sizes and checksums for eight byte-balanced shards.

    Size and checksum are computed on the text after sharding. Range-based shards give no stability
    guarantee when a shard is added, so ``grown_shard`` is null.
    """
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(documents, SHARDS).select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    plan = mixture_plan(read_corpus_table(spark, folder, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(read_corpus_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition counts, language reference distances and ``kept`` flag."""
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang"
    )
    return evaluate_quality(documents, fit_language_references(documents)).drop(
        "text", "lang"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label, if any, was held out."""
    documents = read_corpus_table(spark, folder, "documents")
    model = toxicity_model(documents, read_corpus_table(spark, folder, "labels"))
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours by sign-bit Hamming distance for each ID divisible by 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    codes = embeddings.select("vec_id", binary_quantize("embedding").alias("code"))
    return find_nearest_neighbours(
        codes, codes.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rows = [F.struct(*map(F.lit, rule)) for rule in URL_RULES]
    rules = (
        spark.range(1).select(F.inline(F.array(*rows))).toDF("host", "path", "verdict")
    )
    verdicts = apply_url_rules(read_corpus_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license ``labels`` and the ``score`` of its best match.

    The base columns only include matches of the common short license names in ``NAMES``.
    """
    scanned = scan_licenses(read_corpus_table(spark, folder, "documents"))
    base_template_ids = [TEMPLATES.index(template) for template in NAMES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    tokenized = tokenize(read_corpus_table(spark, folder, "documents"))
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out the labels of one in five documents for evaluation."""
    return train_toxicity(documents, labels.filter(~_is_held_out()))


def mixture_plan(documents: DataFrame) -> DataFrame:
    """Plan a mixture of 1.5 times the corpus word count, capped at two epochs per source."""
    sizes = document_sizes(documents)
    weights = assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return plan_mixture(sizes, weights, total_share=MIX_SHARE, max_epochs=MAX_EPOCHS)


def tokenize(documents: DataFrame) -> DataFrame:
    """Add ``token_ids`` from the multilingual vocabulary, the token count and two checksums."""
    digests = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "ids_sha256": F.sha2(
            F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        round_trip(documents, load_vocabulary(VOCABULARY))
        .withColumns(digests)
        .drop("decoded")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
