"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators.joins import join_on
from stratamart.session import materialize

# Under one hash a hub of any size is gone after two steps, whereas a new hash would only halve it.
STEPS_PER_HASH = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column list of edges with a node of its ``component``.

    Each step merges every node into its neighbour with the smallest hash, which shrinks any graph
    by a constant share, so even a long chain takes a logarithmic number of steps until no edge is
    left. A hub is only an aggregate and a splittable join key. Steps are written to shared
    storage. Nodes that are linked only to themselves are left out.
    """
    edges = materialize(_simplify_edges(edges.toDF("a", "b")), "edges")
    merges = []
    while not merges or not edges.isEmpty():
        leaders = materialize(
            _min_hash_neighbours(edges, seed=len(merges) // STEPS_PER_HASH), "leaders"
        )
        for end in ("a", "b"):
            merged = join_on(edges, leaders.toDF(end, "leader"), [end], "inner")
            edges = merged.drop(end).withColumnRenamed("leader", end)
        edges = materialize(_simplify_edges(edges), "edges")
        merges.append(leaders)

    labels = merges.pop().toDF("node", "component")
    for leaders in reversed(merges):
        inherited = join_on(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = inherited.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return materialize(labels, "components")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """The edges without loops, repeats or direction."""
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*ends).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, whichever of itself and its neighbours has the smallest hash."""
    drawn = [
        F.struct(F.xxhash64(F.lit(seed), end).alias("draw"), F.col(end).alias("leader"))
        for end in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*drawn).alias("drawn")
        )
        .groupBy("node")
        .agg(F.min("drawn")["leader"].alias("leader"))
    )
