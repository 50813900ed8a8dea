"""Allow or block URLs by host and path rules, without shuffling the pages.

Each URL has one candidate key per host suffix and path prefix that a rule could match. The keys of
all pages form the universe of a Bloom filter cascade, so it identifies rule keys with no false
positives. A second cascade, built over the rules alone, identifies the blocking rules.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    CascadeTooLarge,
    cascade_contains,
    build_cascade,
    key_digest,
)
from stratamart.llm.frames import unique_column_name, with_column_once
from stratamart.operators.joins import join_on
from stratamart.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    default: str = ALLOW,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest combined host and
    path takes precedence, with ties broken by host length. A rule listed with both verdicts blocks,
    a null path is treated as empty, and a rule without a host is ignored. If a cascade would exceed
    ``max_cascade_bytes``, matching falls back to a join with the same result.

    A null URL or one without ``://`` has an empty host and path. If no rule matches, ``rule`` is
    null and the verdict is ``default``. URLs of any length are supported, duplicate rows are
    preserved, and empty input returns no rows. The four output columns are overwritten if present.
    """
    rules = materialize(_aggregate_rules_by_key(rules), "url-rules")
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    keys = _url_keys(rules)
    match_col = unique_column_name(pages, "winner")
    try:
        matched = _match_rule_by_cascades(
            pages, keys, rules, match_col, max_cascade_bytes
        )
    except CascadeTooLarge:
        matched = _match_rule_by_join(pages, keys, rules, match_col)
    key = F.col(match_col)["key"]
    is_blocked = F.col(match_col)["blocks"]
    verdict = F.when(key.isNull(), default).when(is_blocked, BLOCK).otherwise(ALLOW)
    rule = F.concat(key["host"], key["path"])
    return matched.withColumns({"rule": rule, "verdict": verdict}).drop(match_col)


def _aggregate_rules_by_key(rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    is_blocked = F.when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).otherwise(
        F.raise_error(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    )
    key = _key(_ascii_lower(F.col("host")), F.coalesce("path", F.lit("")))
    rules_with_host = rules.filter(F.col("host") != "")
    return rules_with_host.groupBy(key.alias("key")).agg(
        F.max(is_blocked).alias("blocks")
    )


def _url_keys(rules: DataFrame) -> Column:
    """Build a page's candidate keys for every host depth and path length found in the rules."""
    host_depths, path_lengths = rules.agg(
        F.collect_set(F.size(F.split("key.host", r"\."))),
        F.collect_set(F.length("key.path")),
    ).first()

    def truncate_to_lengths(
        lengths: list[int], truncate: Callable[[Column], Column]
    ) -> Column:
        return F.array_distinct(
            F.transform(F.lit(lengths).cast("array<int>"), truncate)
        )

    hosts = truncate_to_lengths(
        host_depths,
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    )
    paths = truncate_to_lengths(path_lengths, lambda n: F.left("path", n))
    return F.flatten(
        F.transform(hosts, lambda host: F.transform(paths, lambda p: _key(host, p)))
    )


def _match_rule_by_cascades(
    pages: DataFrame, keys: Column, rules: DataFrame, match_col: str, max_bytes: int
) -> DataFrame:
    digests = F.transform(keys, key_digest)
    hashed_rules = rules.withColumn("digest", key_digest(F.col("key")))
    rule_cascade = build_cascade(
        hashed_rules, pages.select(F.explode(digests).alias("digest")), max_bytes
    )
    block_cascade = build_cascade(
        hashed_rules.filter("blocks"), hashed_rules, max_bytes
    )

    digests_col = unique_column_name(pages, "probes")
    pages = with_column_once(pages, digests_col, digests)
    match_mask = cascade_contains(rule_cascade, F.col(digests_col))
    matching_keys = F.zip_with(
        keys, match_mask, lambda key, is_match: F.when(is_match, key)
    )
    pages = with_column_once(pages, match_col, F.array_max(matching_keys)).drop(
        digests_col
    )
    is_blocked = cascade_contains(block_cascade, F.array(key_digest(F.col(match_col))))[
        0
    ]
    return pages.withColumn(
        match_col, F.struct(F.col(match_col).alias("key"), is_blocked.alias("blocks"))
    )


def _match_rule_by_join(
    pages: DataFrame, keys: Column, rules: DataFrame, match_col: str
) -> DataFrame:
    candidates = (
        pages.select("host", "path").distinct().withColumn("key", F.explode(keys))
    )
    matches = join_on(candidates, rules, ["key"], "inner")
    best_matches = matches.groupBy("host", "path").agg(
        F.max(F.struct("key", "blocks")).alias(match_col)
    )
    join_key = unique_column_name(pages, "place")
    best_matches = best_matches.select(
        F.struct("host", "path").alias(join_key), match_col
    )
    return pages.join(
        best_matches, F.struct("host", "path") == F.col(join_key), "left"
    ).drop(join_key)


def _key(host: Column, path: Column) -> Column:
    """Build a sortable rule key, where the greatest key has the highest precedence."""
    return F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        host.alias("host"),
        path.alias("path"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
