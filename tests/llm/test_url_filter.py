"""URL filter tests. All URLs are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugewatch.llm.url_filter import (
    Rule,
    build_bloom_filter,
    classify_urls,
    probe_bloom_filter,
)
from tests.llm.corpora import create_documents_df

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("a.example.net", "/e", "block"),
]


def run_url_filter(spark, urls, blocklist, rules=(), **options):
    pages_df, blocklist_df = (
        create_documents_df(spark, list(enumerate(rows)), PAGE_SCHEMA)
        for rows in (urls, blocklist)
    )
    return sorted(classify_urls(pages_df, blocklist_df, rules, **options).collect())


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    expected = {
        "https://WWW.Example.NET/en/1?x#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://a.example.net/en/": (
            "a.example.net",
            "/en/",
            "a.example.net/e",
            "block",
        ),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "x://É.internet/a://b#c?d": ("É.internet", "/a://b", None, "allow"),
        "http://example.org/listed": ("example.org", "/listed", None, "block"),
        "http://example.org/"
        + "p" * 300_000: ("example.org", "/" + "p" * 300_000, None, "allow"),
        "example.org/listed": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(
        spark,
        expected,
        ["example.net/en/1?x", "example.org/listed", None, "", "://"],
        RULES,
    )
    assert [tuple(row[1:5]) for row in actual] == list(expected.values())


def test_blocks_urls_with_same_canonical_form(spark):
    equivalent_urls = [
        "https://u@WWW.example.org.:443/a/?y=2&x=1#top",
        "ftp://example.org:80/a?x=1&utm_source=feed&&y=2",
    ]
    different_urls = [
        "http://example.org/A?x=1&y=2",
        "http://example.org:81/a?x=1&y=2",
        "http://example.org/a?x=1",
    ]
    actual = run_url_filter(
        spark, equivalent_urls + different_urls, ["http://example.org/a?x=1&y=2"] * 2
    )
    assert [row.verdict for row in actual] == ["block"] * 2 + ["allow"] * 3


@pytest.mark.parametrize("bits_per_url", [0.5, 12])
def test_bloom_filter_false_positives_are_not_blocked(spark, bits_per_url):
    urls = [f"http://example.org/{i}" for i in range(4000)]
    actual = run_url_filter(spark, urls, urls[:2000], bits_per_url=bits_per_url)
    assert [row.is_listed for row in actual] == [True] * 2000 + [False] * 2000


def test_bloom_filter_has_low_false_positive_rate(spark):
    urls_df = spark.range(40_000).withColumn("canonical", F.col("id").cast("string"))
    candidates_df = probe_bloom_filter(
        urls_df, build_bloom_filter(urls_df.where("id < 5120"), 120), 120
    ).where("possible_hit")
    assert candidates_df.where("id < 5120").count() == 5120
    assert candidates_df.where("id >= 5120").count() < 350


def test_duplicate_pages_null_ids_and_empty_tables(spark):
    rows = [(None, "http://example.org/"), (1, "http://example.com/")] * 2
    pages_df = create_documents_df(spark, rows, PAGE_SCHEMA)
    empty_df = create_documents_df(spark, [], PAGE_SCHEMA)
    actual = (
        classify_urls(pages_df, pages_df.where("page_id = 1"))
        .select("page_id", "verdict")
        .collect()
    )
    assert Counter(map(tuple, actual)) == {(None, "allow"): 2, (1, "block"): 2}
    assert [row.verdict for row in classify_urls(pages_df, empty_df).collect()] == [
        "allow"
    ] * 4
    assert classify_urls(empty_df, pages_df, RULES).collect() == []
