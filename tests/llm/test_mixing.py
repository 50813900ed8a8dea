"""Tests that source mixing is deterministic and meets each target to within one document."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from stratamart.llm.mixing import apply_mixture, document_sizes, plan_mixture
from stratamart.llm.queries import mixture_plan, source_mixture
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    stored,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, get_physical_plan, settings


def reference_targets(sizes, total_share=1.5, max_epochs=2):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, budget = {}, total_share * sum(sizes.values())
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > max_epochs * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = max_epochs * sizes[name]
            budget -= targets[name]
            del weights[name]


def test_each_source_is_within_one_document_of_target(spark, medium_data):
    mixture = collect_by_id(source_mixture(spark, medium_data))
    by_source = defaultdict(list)
    for document in stored(medium_data, "documents"):
        assert mixture[document["doc_id"]]["size"] == len(words_of(document["text"]))
        by_source[document["source"]].append(mixture[document["doc_id"]])
    sizes = {name: sum(row["size"] for row in rows) for name, rows in by_source.items()}
    for name, target in reference_targets(sizes).items():
        rows, rate = by_source[name], target / sizes[name]
        assert all(r["source_size"] == sizes[name] for r in rows)
        assert all(r["target"] == pytest.approx(target) for r in rows)
        assert {row["copies"] for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row["taken"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )


def test_plan_avoids_python_udfs_and_depends_on_seed_not_partitioning(spark):
    rng = Random(2)
    sources = ["hot" if i % 2 else f"s{i % 6}" for i in range(4_000)]
    rows = [
        (doc_id, source, rng.choice([5, 5, 90]))
        for doc_id, source in enumerate(sources)
    ]
    sizes = make_df(spark, "doc_id bigint, source string, size bigint", rows)
    weights = make_df(
        spark, "source string, weight double", [("hot", 1), ("s0", 3), ("s2", None)]
    )
    plan = plan_mixture(sizes, weights, total_share=0.4)
    assert "Python" not in get_physical_plan(plan) and "Arrow" not in get_physical_plan(
        plan
    )
    baseline = collect_by_id(plan)
    assert {row["source"] for row in baseline.values() if row["copies"]} == {
        "hot",
        "s0",
    }
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            collect_by_id(plan_mixture(sizes.repartition(5), weights, total_share=0.4))
            == baseline
        )
        assert (
            collect_by_id(plan_mixture(sizes, weights, total_share=0.4, seed=1))
            != baseline
        )


def test_skewed_source_with_equal_size_documents_is_spread_across_partitions(spark):
    source_expr = "if(id % 3 = 0, 'hot', string(id % 20)) AS source"
    sizes = spark.range(30_000).selectExpr("id AS doc_id", source_expr, "7L AS size")
    weights = sizes.select("source", F.lit(1).alias("weight"))
    spark_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, spark_conf):
        plan = (
            plan_mixture(sizes, weights)
            .select("copies", F.spark_partition_id())
            .collect()
        )
    assert (
        max(Counter(partition_id for _, partition_id in plan).values()) < len(plan) / 5
    )


def test_edge_case_rows_are_replicated_according_to_plan(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "a b", "c d e"], sources=["é", None, "Z"]
    )
    docs = docs.withColumn("doc_id", F.nullif("doc_id", F.lit(3)))
    docs = with_conflicting_columns(
        docs.union(docs), "size", "copies", "_copies", "_document"
    )
    plan = mixture_plan(docs)
    plan_by_id = collect_by_id(plan)
    sizes = {row["source"]: row["source_size"] for row in plan_by_id.values()}
    targets = {row["source"]: row["target"] for row in plan_by_id.values()}
    assert targets == pytest.approx(reference_targets(sizes))
    assert [plan_by_id[doc_id]["size"] for doc_id in (0, None, 8)] == [0, 2, 4]
    assert plan_by_id[0]["copies"] == 0
    mixed = apply_mixture(docs, plan)
    assert mixed.columns == docs.columns
    output_counts = Counter(row.doc_id for row in mixed.select("doc_id").collect())
    assert output_counts == Counter(
        {doc_id: 2 * row["copies"] for doc_id, row in plan_by_id.items()}
    )


def test_empty_input_returns_empty_plan(spark):
    assert document_sizes(documents(spark, [])).collect() == []
    assert mixture_plan(documents(spark, [])).collect() == []
