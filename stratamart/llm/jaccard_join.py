"""Exact Jaccard self-join on word shingles using grouped prefixes (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must overlap in their first few
shingles (their prefix). Sets with the same size and prefix form a prefix group, and candidates are
generated between groups rather than individual sets.

Each prefix group is bucketed by its most frequent prefix shingle (the ``home`` column).
Near-duplicates therefore fall into a few buckets, and a set is shuffled once per bucket it could
match rather than once per shingle or pair. A bucket and its candidates form a comparison group (the
``meeting`` column), which is split into tiles of bounded size. Each tile emits only a spanning
forest of its links and a link count per set, so the list of pairs is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions.numbers import integer_divide
from stratamart.llm.frames import unique_column_name
from stratamart.llm.jaccard_tiles import LINKS_SCHEMA, tile_links
from stratamart.llm.shingle_sets import SET, shingle_sets
from stratamart.operators.components import connected_components
from stratamart.operators.joins import join_on, with_group_aggregates
from stratamart.session import materialize, get_shuffle_partitions

# Approximate maximum number of tokens and sets on each side of a tile. If a comparison group would
# leave tasks idle, its tiles shrink by a factor of up to MAX_NARROWING.
TILE_TOKENS = 1 << 19
TILE_SETS = 1 << 10
MAX_NARROWING = 12


def jaccard_join(
    documents: DataFrame,
    *,
    threshold: float = 0.75,
    width: int = 5,
    text: str = "text",
    id_column: str = "doc_id",
    count_links: bool = True,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``n_links``.

    Each document is represented by its distinct shingles of ``width`` whitespace-separated words,
    with ASCII letters lowercased. A shorter document forms a single shingle. Two documents are
    linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest
    id in the connected component.

    Counting links requires verifying every pair of distinct near-duplicates. If ``count_links`` is
    false, ``n_links`` is omitted and pairs in a large cluster known to be connected are skipped.

    Texts are never truncated. A text that is null or has no words has an empty set and no links.
    Duplicate rows link to each other and are all returned. Rows with a null id are matched, but
    cannot supply the component id. No other columns are read, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    similarity = Fraction(threshold).limit_denominator(10_000)
    doc_sets, tokens = shingle_sets(documents, text, id_column, width)
    copies = doc_sets.groupBy(*SET).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    copies = materialize(copies.filter(F.col("size") > 0), "set-copies")
    members = materialize(_group_candidate_sets(tokens, similarity), "set-groups")
    assignments = materialize(
        _assign_comparison_groups(members, copies, similarity), "set-seats"
    )

    def verify(df: DataFrame, all_tiles: bool) -> DataFrame:
        return materialize(
            _verify_candidates(members, df, similarity, tile_sets, all_tiles),
            "set-links",
        )

    links = verify(assignments, all_tiles=count_links)
    components = _find_components(links)
    if not count_links:
        unresolved = _unresolved_assignments(assignments, components, tile_sets)
        if not unresolved.isEmpty():
            links = links.union(verify(unresolved, all_tiles=True))
            components = _find_components(links)

    set_results = materialize(_classes(copies, components, links), "set-classes")
    joined = join_on(doc_sets, set_results, SET, "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, *, text: str = "text", id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each ``jaccard_join`` component.

    Null ids sort last, ties are broken by text hash, and exact duplicates are reduced to one row.
    Texts with no words are not considered duplicates and are all kept.
    """
    key = unique_column_name(documents, "document")
    key_fields = {
        "unnamed": F.isnull(id_column),
        "id": F.col(id_column),
        "text": F.xxhash64(text),
    }
    keyed = documents.withColumn(
        key, F.struct(*[c.alias(name) for name, c in key_fields.items()])
    )
    joined = jaccard_join(keyed, text=text, id_column=key, count_links=False, **options)
    is_canonical = (F.col(key) == F.col("component_id")).alias("stays")
    key_counts = (
        joined.filter(F.col("n_shingles") > 0).groupBy(key, is_canonical).count()
    )
    duplicates = materialize(key_counts.filter("NOT stays OR count > 1"), "duplicates")
    unique_rows = keyed.join(duplicates, key, "left_anti")
    deduplicated = keyed.join(
        duplicates.filter("stays"), key, "left_semi"
    ).dropDuplicates([key])
    return unique_rows.union(deduplicated).drop(key)


def _group_candidate_sets(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the sets that could have a match, with their ``group`` and ``prefix`` token count.

    Shingles unique to a set sort first and may fill its entire prefix.
    """
    numerator, denominator = similarity.as_integer_ratio()
    min_overlap = integer_divide(
        F.col("size") * numerator + denominator - 1, denominator
    )
    prefix_length = (F.size("tokens") - min_overlap + 1).cast("int")
    return (
        sets.withColumn("prefix", prefix_length)
        .filter(F.col("prefix") > 0)
        .withColumn("group", F.xxhash64("size", F.slice("tokens", 1, F.col("prefix"))))
        .withColumn("shared", F.size("tokens"))
    )


def _assign_comparison_groups(
    members: DataFrame, copies: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return one row per set, comparison group (``meeting``) and join side (``is_host``).

    A comparison group joins one bucket (the build side, ``host``) with its candidates (the probe
    side, ``guest``). When two buckets could match, the smaller probes the larger. A bucket probes
    itself if its own sets could match. A probed bucket puts all of its sets on the build side,
    whether or not they could match each other.
    """
    postings = materialize(
        _shared_prefix_postings(members, similarity), "prefix-postings"
    )
    most_frequent_token = F.max_by("token", F.struct("rivals", -F.col("token")))
    buckets = postings.groupBy("group", "size", "weight").agg(
        most_frequent_token.alias("home")
    )
    buckets = materialize(buckets, "group-homes")
    bucket_loads = with_group_aggregates(
        buckets, ["home"], F.sum("weight").alias("load")
    )
    bucket_postings = (
        postings.join(
            bucket_loads.select("group", "size", "home", "load"), ["group", "size"]
        )
        .groupBy("token", "load", "home")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    probe, build = (
        bucket_postings.select("token", F.struct("*").alias(name))
        for name in ("guest", "host")
    )
    sides = [
        F.struct(
            F.col(f"{side}.home").alias("home"), F.lit(side == "host").alias("is_host")
        )
        for side in ("guest", "host")
    ]
    bucket_assignments = (
        join_on(probe, build, ["token"], "inner")
        .filter("(guest.load, guest.home) <= (host.load, host.home)")
        .filter("guest.size <= host.reach AND host.size <= guest.reach")
        .select(F.col("host.home").alias("meeting"), F.inline(F.array(*sides)))
        .distinct()
    )
    sets = members.select(*SET, "group", "shared").join(copies.drop("first_id"), SET)
    bucketed_sets = join_on(sets, buckets.drop("weight"), ["group", "size"], "inner")
    return join_on(bucketed_sets, bucket_assignments, ["home"], "inner").select(
        *SET, "shared", "copies", "home", "meeting", "is_host"
    )


def _shared_prefix_postings(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one posting per group and prefix token, for tokens in more than one set's prefix.

    ``rivals`` is the number of sets with the token in their prefix. ``reach`` is the largest set
    size the group could match if this is their first common token, since only the tokens from that
    position onwards can overlap.
    """
    numerator, denominator = similarity.as_integer_ratio()
    prefix = F.slice("tokens", 1, F.col("prefix")).alias("tokens")
    groups = members.groupBy("group", "size", "shared", prefix).agg(
        F.count("*").alias("members"), F.sum("shared").alias("weight")
    )
    remaining = (F.col("shared") - F.col("place")).cast("bigint")
    max_size = integer_divide(remaining * (numerator + denominator), numerator) - F.col(
        "size"
    )
    postings = groups.select(
        "*", F.posexplode("tokens").alias("place", "token")
    ).select("token", "group", "size", "members", "weight", max_size.alias("reach"))
    token_counts = postings.groupBy("token").agg(F.sum("members").alias("rivals"))
    return join_on(
        postings.drop("members"), token_counts.filter("rivals > 1"), ["token"], "inner"
    )


def _plan_tiles(assignments: DataFrame, tile_sets: int, all_tiles: bool) -> DataFrame:
    """Compute the build (``blocks``) and probe (``lots``) block counts per comparison group."""
    n_partitions = get_shuffle_partitions(assignments.sparkSession)
    target_blocks = F.lit(math.sqrt(n_partitions) if all_tiles else n_partitions)

    def count_blocks(side_filter: Column) -> Column:
        by_tokens = F.sum(F.when(side_filter, F.col("shared"))) / TILE_TOKENS
        by_sets = F.count_if(side_filter) / tile_sets
        return F.ceil(
            F.greatest(
                by_tokens, by_sets, F.least(MAX_NARROWING * by_sets, target_blocks)
            )
        )

    is_build = F.col("is_host")
    n_build = count_blocks(is_build).alias("blocks")
    n_probe = count_blocks(~is_build).alias("lots")
    return (
        assignments.groupBy("meeting")
        .agg(n_build, n_probe)
        .filter("blocks > 0 AND lots > 0")
    )


def _verify_candidates(
    members: DataFrame,
    assignments: DataFrame,
    similarity: Fraction,
    tile_sets: int,
    all_tiles: bool,
) -> DataFrame:
    """Find links between each probe block and every build block (only one unless ``all_tiles``)."""
    n_build_blocks = F.col("blocks")
    n_probe_blocks = F.col("lots")
    row_hash = F.xxhash64("fingerprint", "meeting", "is_host")
    build_block = F.pmod(row_hash, n_build_blocks)
    probe_block = F.pmod(row_hash, n_probe_blocks)

    def get_tiles(
        block: Column, n_other: Column, tile_id: Callable[[Column], Column]
    ) -> Column:
        step = F.lit(1) if all_tiles else n_build_blocks
        # If build blocks outnumber probe blocks, some may go unpaired; the group stays unresolved.
        first = block % step
        return F.when(
            first < n_other, F.transform(F.sequence(first, n_other - 1, step), tile_id)
        )

    build_tiles = get_tiles(
        build_block, n_probe_blocks, lambda i: build_block * n_probe_blocks + i
    )
    probe_tiles = get_tiles(
        probe_block, n_build_blocks, lambda i: i * n_probe_blocks + probe_block
    )
    # Assign a comparison group's tiles to consecutive partitions so large groups spread evenly.
    n_partitions = get_shuffle_partitions(members.sparkSession)
    partition_id = F.pmod(
        F.hash("meeting").cast("bigint") + F.col("tile"), F.lit(n_partitions)
    ).cast("int")

    def verify_tile(tile: pa.Table) -> pa.Table:
        return tile_links(tile, similarity)

    return (
        join_on(
            assignments,
            _plan_tiles(assignments, tile_sets, all_tiles),
            ["meeting"],
            "inner",
        )
        .transform(join_on, members.drop("shared"), SET, "inner")
        .withColumn(
            "tile",
            F.explode(F.when(F.col("is_host"), build_tiles).otherwise(probe_tiles)),
        )
        .withColumn("task", partition_id)
        .drop("shared", "blocks", "lots")
        .repartitionById(n_partitions, "task")
        .groupBy("task", "meeting", "tile")
        .applyInArrow(verify_tile, LINKS_SCHEMA)
    )


def _unresolved_assignments(
    assignments: DataFrame, components: DataFrame, tile_sets: int
) -> DataFrame:
    """Return the assignments that still need verification, given the components found so far.

    Each comparison group with multiple build blocks is split in two. Build sets in its largest
    component are compared with the probe sets outside that component, and the remaining build sets
    are compared with all probe sets.
    """
    large_groups = _plan_tiles(assignments, tile_sets, all_tiles=False).filter(
        F.col("blocks") > 1
    )
    labelled = join_on(assignments, large_groups, ["meeting"], "left_semi").join(
        components, SET, "left"
    )
    labelled = materialize(labelled, "crowded-seats")
    sizes = (
        labelled.filter(F.isnotnull("component"))
        .groupBy("meeting", "component")
        .count()
    )
    largest = sizes.groupBy("meeting").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    in_largest = F.coalesce(
        F.col("component") == F.col("largest.component"), F.lit(False)
    )
    subgroups = F.when(F.col("is_host"), F.array(in_largest)).otherwise(
        F.array(F.lit(False), ~in_largest)
    )
    return (
        join_on(labelled, largest, ["meeting"], "left")
        .withColumn("half", F.explode(F.array_distinct(subgroups)))
        .withColumn("meeting", F.struct("meeting", "half"))
        .select(*assignments.columns)
    )


def _find_components(links: DataFrame) -> DataFrame:
    root = F.struct(*[F.col(f"root_{name}").alias(name) for name in SET])
    return connected_components(links.select(F.struct(*SET), root)).select(
        "node.*", "component"
    )


def _classes(copies: DataFrame, components: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each set whose documents have any links."""
    labelled = with_group_aggregates(
        components.join(copies, SET),
        ["component"],
        F.min("first_id").alias("component_id"),
    )
    degrees = links.groupBy(*SET).agg(F.sum("links").alias("links"))
    linked = labelled.select(*SET, "component_id").join(degrees, SET)
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return (
        copies.join(linked, SET, "left")
        .select(*SET, F.coalesce("component_id", "first_id"), n_links)
        .toDF(*SET, "component_id", "n_links")
        .filter(F.col("n_links") > 0)
    )
