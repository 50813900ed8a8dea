"""Mixing sources to target weights by systematic sampling (Madow, 1949), in built-in functions.

The documents of a source are lined up and their expected copies are summed along the line. With
one random offset added to the sums, a document is taken once for each integer that its stretch
crosses. The line is ordered by size, so every source misses its target by less than its largest
document, and no document's copies differ from their expectation by a whole one.

A document is known by its ``doc_id`` and ``source``; null is an id and a source like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions.numbers import integer_divide
from stratamart.llm.frames import unique_column_name
from stratamart.llm.words import word_count
from stratamart.operators.joins import join_on
from stratamart.operators.numbering import running_totals
from stratamart.session import materialize

# Expected copies are whole multiples of 1 / ONE_COPY, so their sums are exact in any order.
ONE_COPY = 1 << 24


def document_sizes(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """A stored table of each document's ``doc_id``, ``source`` and ``size``, by default in words.

    A null or negative size is 0. Rows of equal id and source are one document, of their total size.
    Texts of any length are counted whole, no other column is read, and an empty table has no rows.
    """
    size = F.greatest(
        (word_count("text") if size is None else size).cast("bigint"), F.lit(0)
    )
    sizes = documents.groupBy("doc_id", "source").agg(F.sum(size).alias("size"))
    return materialize(sizes, "document-sizes")


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources, by code point with null last, each ``weight`` of a cycle in turn."""
    sources = sizes.select(F.col("source").isNull().alias("last"), "source").distinct()
    ranked = running_totals(
        materialize(sources, "sources"), ["last", "source"], {"rank": F.lit(1)}
    )
    turn = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, cycle))), turn).alias("weight")
    )


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add to ``document_sizes`` each document's ``copies``, its ``source_size`` and its ``target``.

    ``weights`` holds ``source`` and ``weight``. The sources share ``total_share`` times the size
    of the corpus by weight. No target exceeds ``max_epochs`` times its source's size; the excess
    goes to the others by weight, and is given up if all are full. A source without a positive
    weight and a document of size 0 get no copies. The result depends on the rows and ``seed`` only.
    """
    sources = _compute_source_targets(sizes, weights, total_share, max_epochs)
    rate = F.coalesce(
        F.round(F.try_divide("target", "source_size") * ONE_COPY), F.lit(0)
    )
    expected_in_source = F.col("rate") * F.col("documents")
    sources = running_totals(
        sources.withColumn("rate", rate.cast("bigint")),
        ["source"],
        {"end": expected_in_source},
    )
    start = (F.col("end") - expected_in_source).alias("start")
    sources = materialize(
        sources.select("source", "source_size", "target", "rate", start), "rates"
    )

    # All sources are summed as one line, which is cut into ranges: a large source spans many tasks.
    line = join_on(sizes, sources, ["source"], "inner")
    line = line.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    expected = F.when(F.col("size") > 0, F.col("rate")).otherwise(0)
    line = running_totals(
        line, ["source", "size", "draw", "doc_id"], {"summed": expected}
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(ONE_COPY))
    reached = F.col("summed") - F.col("start") + offset
    copies = integer_divide(reached, ONE_COPY) - integer_divide(
        reached - expected, ONE_COPY
    )
    return line.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Every row of ``documents``, unchanged, as often as the plan takes its document."""
    key = unique_column_name(documents, "document")
    copies = unique_column_name(documents, "copies")
    document = F.struct("doc_id", "source")
    taken = (
        plan.filter(F.col("copies") > 0).select(document, "copies").toDF(key, copies)
    )
    return (
        documents.withColumn(key, document)
        .join(taken, key)
        .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
        .drop(key, copies)
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count_if(F.col("size") > 0).alias("documents"),
    )
    positive = weights.filter(F.col("weight") > 0).groupBy("source")
    weighted = join_on(
        totals, positive.agg(F.max("weight").alias("weight")), ["source"], "left"
    )
    sources = materialize(weighted, "source-sizes")
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    ceiling = F.col("source_size") * float(max_epochs)

    # Each pass hands the excess of the full sources to the others, until no more of them fill up.
    per_weight, known_full = 0.0, -1
    while True:
        full = weight * per_weight > ceiling
        n_full, total, spent, open_weight = sources.agg(
            F.count_if(full),
            F.sum("source_size"),
            F.sum(F.when(full, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~full, weight)),
        ).first()
        if n_full <= known_full or not open_weight:
            return sources.withColumn("target", F.least(ceiling, weight * per_weight))
        per_weight = (total * total_share - spent * max_epochs) / open_weight
        known_full = n_full
