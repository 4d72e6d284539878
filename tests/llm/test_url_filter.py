"""Tests for URL rules, canonicalization and blocklist filtering. All URLs are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, format_string

from starsift.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_bloom_filter,
    canonical_url,
    filter_urls,
    probe_bloom_filter,
)
from tests.llm.support import (
    assert_passed_through,
    assert_no_python_udfs_or_cross_joins,
    table,
    count_rows_by,
    with_conflicting_columns,
)


def make_url_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def make_numbered_url_df(spark, *range_args):
    url = format_string("http://site.example/%d", "id")
    return spark.range(*range_args).withColumn("url", url)


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://me@WWW.A.example.:443//a//B/?utm_term=x&z=1&&a=2#top": "a.example/a/B?a=2&z=1",
        "http://shop.example/": "shop.example",
        "http://shop.example:8080?ref=x&reference=y": "shop.example:8080?reference=y",
        "http://shop.example#a?b": "shop.example",
        "file:///etc": None,
        "shop.example/a": None,
        None: None,
    }
    assert (
        dict(make_url_df(spark, expected).select("url", canonical_url("url")).collect())
        == expected
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "test", "/"),
        UrlRule(BLOCK, "shop.test", "/es/"),
        UrlRule(ALLOW, "tie.example"),
        UrlRule(BLOCK, "tie.example"),
    ]
    long_path = "/" + "x" * 200_000
    expected = {
        "http://A.Shop.TEST/es/1?x#y": (
            "a.shop.test",
            "/es/1",
            "shop.test/es/",
            False,
            BLOCK,
        ),
        "http://myshop.test/es/": ("myshop.test", "/es/", "test/", True, ALLOW),
        "http://shop.test/ES/": ("shop.test", "/ES/", "test/", False, ALLOW),
        "http://shop.test?/es/": ("shop.test", "", None, False, ALLOW),
        "http://tie.example": ("tie.example", "", "tie.example", False, BLOCK),
        "a://É.example:1/b://c": ("É.example:1", "/b://c", None, False, ALLOW),
        f"https://www.bad.example{long_path}/": (
            "www.bad.example",
            f"{long_path}/",
            None,
            True,
            BLOCK,
        ),
        **dict.fromkeys(("shop.test/es/", "", None), ("", "", None, False, ALLOW)),
    }
    blocklist = [
        "http://myshop.test/es",
        *[f"http://bad.example{long_path}"] * 2,
        "",
        None,
    ]
    urls = [*expected, *expected]
    pages_df = with_conflicting_columns(
        make_url_df(spark, urls), "host", "verdict", "canonical", "bits", "possible"
    )
    result_df = filter_urls(pages_df, make_url_df(spark, blocklist), rules)
    results = result_df.collect()
    assert count_rows_by(
        results, "url", "host", "path", "rule", "listed", "verdict"
    ) == Counter((url, *expected[url]) for url in urls)
    assert_passed_through(results)
    assert_no_python_udfs_or_cross_joins(result_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = make_numbered_url_df(spark, 100_000).withColumn("canonical", col("url"))
    bloom_filter = build_bloom_filter(urls_df.filter("id < 3200"), blocks=100)
    candidates_df = probe_bloom_filter(urls_df, bloom_filter, blocks=100).filter(
        "possible"
    )
    counts = dict(candidates_df.groupBy(col("id") < 3200).count().collect())
    assert counts[True] == 3200
    assert 0 < counts[False] < 300


@pytest.mark.parametrize("bits_per_url", [16, 0.5])
def test_false_positives_are_never_blocked(spark, without_broadcasts, bits_per_url):
    result_df = filter_urls(
        make_numbered_url_df(spark, 9_000),
        make_numbered_url_df(spark, 0, 12_000, 3),
        (),
        bits_per_url,
    )
    verdicts = sorted(result_df.select("id", "verdict").collect())
    assert verdicts == [(i, ALLOW if i % 3 else BLOCK) for i in range(9_000)]


def test_handles_empty_tables(spark):
    urls_df = make_url_df(spark, ["http://a.example"])
    empty_df = make_url_df(spark, [])
    assert filter_urls(empty_df, urls_df).collect() == []
    assert filter_urls(urls_df, empty_df).select("verdict").collect() == [(ALLOW,)]
