"""Tests that Bloom filter cascades are exact on known keys and URLs match the most specific rule."""

import re
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratamart.definitions import build_definition_sql
from stratamart.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    cascade_contains,
    build_cascade,
    key_digest,
)
from stratamart.llm.queries import url_verdicts
from stratamart.llm.url_filter import apply_url_rules
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, with_conflicting_columns
from tests.support import assert_results_equal, make_df, get_physical_plan, sorted_rows

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def reference_verdict(url, rules):
    _, _, rest = (url or "").partition("://")
    host, slash, path = re.split(r"[?#]", rest)[0].partition("/")
    host, path = ascii_lower(host), slash + path
    normalized_rules = [
        (ascii_lower(domain), prefix or "", verdict)
        for domain, prefix, verdict in rules
        if domain
    ]
    matches = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in normalized_rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matches, default=(0, 0, None, "allow"))[2:]


def test_url_verdicts_match_sql_definition(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/pages.parquet").create_view("pages")
        expected = pa.table(connection.sql(build_definition_sql("url_verdicts")))
    assert_results_equal(url_verdicts(spark, medium_data), expected)


def test_multilevel_cascade_is_exact_and_smaller_than_its_keys(spark):
    keys_df = spark.range(100_000).withColumn("digest", key_digest(F.col("id")))
    is_member = F.col("id") % 20 == 0
    levels = build_cascade(keys_df.filter(is_member), keys_df)
    assert len(levels) >= 3
    assert sum(len(bits.value) for _, bits in levels) < 2 * 5_000
    assert keys_df.filter(
        cascade_contains(levels, F.array("digest"))[0] != is_member
    ).isEmpty()


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 0], ids=["cascades", "join"])
def test_random_rules_and_edge_case_urls_match_reference(spark, max_bytes):
    rng = Random(10)

    def generate_host_and_path(depth):
        host = ".".join(
            rng.choices(["a", "b", "ab", "É", "C"], k=rng.randint(1, depth))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/é"], k=rng.randrange(depth))
        )

    # All hosts are synthetic.
    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("z", None, "block"),
        ("z", "", "allow"),
    ]
    suffixes = rng.choices(["", "?/x", "#/x"], k=2_000)
    urls = [
        "https://" + "".join(generate_host_and_path(5)) + suffix for suffix in suffixes
    ]
    urls += 2 * [
        *EDGE_CASE_TEXTS,
        "a/x",
        "://",
        "ftp://Z",
        "x://z:80/",
        "x://a?u=y://b/",
    ]
    urls.append("x://" + "a." * 9_999)
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, enumerate(urls)), "host", "rule", "key", "_winner"
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULES, rules), max_cascade_bytes=max_bytes
    )
    assert ("Exchange" in get_physical_plan(result_df)) == (max_bytes == 0)
    assert result_df.columns == [*pages_df.columns, "path", "verdict"]
    expected = [
        (page_id, *reference_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert (
        sorted_rows(result_df.select("page_id", "host", "path", "rule", "verdict"))
        == expected
    )


def test_handles_empty_pages_or_rules(spark):
    pages = [(1, "http://a/b")]
    rules = [("a", "/", "block")]
    assert (
        apply_url_rules(
            make_df(spark, PAGES, []), make_df(spark, RULES, rules)
        ).collect()
        == []
    )
    unmatched_df = apply_url_rules(
        make_df(spark, PAGES, pages), make_df(spark, RULES, []), default="block"
    )
    assert sorted_rows(unmatched_df) == [(*pages[0], "a", "/b", None, "block")]
