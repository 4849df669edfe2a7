import re

import pytest
from pyspark.sql import functions as F

from starmart.llm.bloom import BloomFilter, BloomFilterConfig
from starmart.llm.urls import ALLOW, BLOCK, UrlRule, canonicalize_url, classify_urls
from tests.llm.support import make_df
from tests.support import bag, get_physical_plan

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
]


def make_pages_df(spark, urls):
    return make_df(spark, list(enumerate(urls)), "page_id long, url string")


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://user@WWW.Example.COM.:443/a/./b/../c//?b=2&utm_source=x&a=1#top": "example.com/a/c?a=1&b=2",
        "http://example.com/%7euser/%41%2f%zz%ff%": "example.com/~user/A%2F%zz%FF%",
        "http://example.com:8080/Path": "example.com:8080/Path",
        "http://example.com/../..?fbclid=1": "example.com",
        "http://example.com#/a?b": "example.com",
        "example.com/a": None,
        None: None,
    }
    assert (
        dict(
            make_pages_df(spark, list(expected))
            .select("url", canonicalize_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = [
        (
            "http://a.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://example.net?to=/en/", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://planet/", "planet", "/", None, ALLOW),
        (
            "x://Ä.example.com/de/a://b\nc",
            "Ä.example.com",
            "/de/a://b\nc",
            "example.com/de/",
            BLOCK,
        ),
        ("http://a.org/fr/listed", "a.org", "/fr/listed", "org/fr/", ALLOW),
        ("https://www.a.org/listed/#x", "www.a.org", "/listed/", None, BLOCK),
        (
            "http://a.org/" + "long/" * 20_000,
            "a.org",
            "/" + "long/" * 20_000,
            None,
            ALLOW,
        ),
        ("example.net/", "", "", None, ALLOW),
        ("://", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    blocklist_df = make_pages_df(
        spark, ["a.org/listed", "a.org/listed", "http://a.org/fr/listed", None, ""]
    )
    classified_df = classify_urls(
        make_pages_df(spark, [row[0] for row in expected]).withColumn(
            "host", F.lit("mine")
        ),
        blocklist_df,
        RULES,
    )
    assert [row[1:5] for row in sorted(classified_df.collect())] == [
        row[1:] for row in expected
    ]
    assert not re.search("Python|Arrow", get_physical_plan(classified_df))


def test_exact_join_removes_bloom_false_positives_and_handles_skew(shuffling_spark):
    urls = [f"http://a.com/{n}" for n in range(600)] + ["http://a.com/0"] * 300
    blocklist_df = make_pages_df(shuffling_spark, urls[:600:2])
    pages_df = make_pages_df(shuffling_spark, urls).withColumn(
        "page_id", F.when(F.col("page_id") < 600, F.col("page_id"))
    )
    classified_df = classify_urls(
        pages_df, blocklist_df, bloom_size=BloomFilterConfig(max_bytes=64)
    )
    expected = {(n, ALLOW if n % 2 else BLOCK): 1 for n in range(600)} | {
        (None, BLOCK): 300
    }
    assert bag(classified_df, "page_id", "verdict") == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = F.col("id").cast("string")
    bloom = BloomFilter.of(spark.range(5000), key, BloomFilterConfig().n_blocks(5000))
    matched_df = bloom.probe(spark.range(105_000), key, "passes").filter("passes")
    n_true_positives, n_false_positives = matched_df.select(
        F.count_if(F.col("id") < 5000), F.count_if(F.col("id") >= 5000)
    ).first()
    assert n_true_positives == 5000 and n_false_positives < 300


def test_empty_tables(spark):
    empty_df = make_pages_df(spark, [])
    single_page_df = make_pages_df(spark, ["http://a.com/"])
    assert classify_urls(single_page_df, empty_df).first().verdict == ALLOW
    assert classify_urls(empty_df, single_page_df).count() == 0


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "net")
