"""Tests that shards are balanced key ranges with contiguous slots for any key distribution."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stratamart.llm.queries import document_shards
from stratamart.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, settings


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_manifest_covers_all_documents_and_colocates_duplicates(spark, medium_data):
    manifest = collect_by_id(document_shards(spark, medium_data))
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for document in stored(medium_data, "documents"):
        row = manifest[document["doc_id"]]
        text_bytes = document["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row["shard"]] += row["size"]
        shards_by_text[text_bytes].add(row["shard"])
    assert_contiguous_slots(manifest.values())
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.1 * min(shard_sizes.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_manifest_computes_size_and_checksum_after_shuffle(spark, small_data):
    post_shuffle, pre_shuffle = get_physical_plan(
        document_shards(spark, small_data)
    ).split("Exchange")
    assert "crc32(" in post_shuffle and "octet_length(text" in post_shuffle
    assert "crc32(" not in pre_shuffle


def test_splits_skewed_key_and_preserves_order(spark):
    rng = Random(1)
    keys = [
        7 if i % 3 == 0 else int(rng.paretovariate(0.3)) % 2**63 for i in range(30_000)
    ]
    rows = [(doc_id, key, rng.randint(1, 9)) for doc_id, key in enumerate(keys)]
    df = make_df(spark, "doc_id bigint, k bigint, bytes bigint", rows)
    sharded_df = assign_shards(df, 5, key=F.col("k"), size=F.col("bytes"))
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    result = collect_by_id(sharded_df.withColumn("task", F.spark_partition_id()))

    assert_contiguous_slots(result.values())
    ordered_rows = sorted(result.values(), key=lambda row: (row["shard"], row["slot"]))
    assert [row["k"] for row in ordered_rows] == sorted(keys)
    target_size = sum(row[2] for row in rows) / 5
    for shard in range(5):
        assert (
            abs(
                sum(r["bytes"] for r in ordered_rows if r["shard"] == shard)
                / target_size
                - 1
            )
            <= 0.002
        )
    assert max(Counter(row["task"] for row in ordered_rows).values()) < 0.17 * len(rows)

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        rerun = collect_by_id(
            assign_shards(df.repartition(2), 5, key=F.col("k"), size=F.col("bytes"))
        )
    assert all(rerun[doc_id].items() <= result[doc_id].items() for doc_id in result)


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(3))
    )
    df = with_conflicting_columns(
        df.union(df), "shard", "key", "size", "_route", "_task"
    )
    sharded_df = assign_shards(df, 8)
    result = sharded_df.toArrow().to_pylist()
    assert sharded_df.columns == [*df.columns, "slot"]
    assert Counter(row["text"] for row in result) == Counter(2 * EDGE_CASE_TEXTS)
    assert {row["shard"] for row in result} <= set(range(8))
    assert_contiguous_slots(result)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_each_output_file_has_contiguous_slots(spark, tmp_path):
    texts = [f"text {i}" for i in range(300)]
    write_shards(assign_shards(documents(spark, texts), 3), str(tmp_path / "shards"))
    files = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sorted(text for file in files for text in file["text"]) == sorted(texts)
    assert all(f["slot"] == list(range(f["slot"][0], f["slot"][-1] + 1)) for f in files)
