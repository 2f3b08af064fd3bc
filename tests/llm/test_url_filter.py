"""Test URL rules on handwritten cases and the index against brute force. All URLs are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_like, struct

from claimcast.llm.frames import create_literal_df
from claimcast.llm.queries import SITE_RULES, url_verdicts
from claimcast.llm.url_filter import filter_urls, build_rule_index
from claimcast.llm.url_rules import compile_pattern_rules, compile_site_rules
from tests.llm.corpus import (
    assert_matches_statement,
    uses_python_udf,
    with_clashing_columns,
)


def pages(spark, urls):
    return create_literal_df(spark, list(enumerate(urls)), "page_id long, url string")


def make_block_rules(spark, patterns):
    rows = [(pattern, "block") for pattern in patterns]
    return compile_pattern_rules(
        create_literal_df(spark, rows, "pattern string, verdict string")
    )


def test_longest_site_rule_takes_precedence_over_shorter_rules_and_patterns(spark):
    cases = {
        "https://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.io/?to=http://b.net/": ("a.io", "/", None, "allow"),
        "a\n://É\n.org/fr/\n": ("É\n.org", "/fr/\n", "org/fr/", "allow"),
        "http://a.org/fr/a-long-pattern": (
            "a.org",
            "/fr/a-long-pattern",
            "org/fr/",
            "allow",
        ),
        "http://whole.io#top": ("whole.io", "", "whole.io", "block"),
        "http://whole.iox/": ("whole.iox", "/", None, "allow"),
        "http://x.net/"
        + "a/" * 50_000: ("x.net", "/" + "a/" * 50_000, "net/", "block"),
        "example.net/a-long-pattern": ("", "", "a-long-pattern", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    conflicting_rules = [("WHOLE.io", None, "allow"), ("whole.io", "", "block")]
    invalid_rules = [(None, "/", "block"), ("planet", "/", None)]
    schema = "host string, path string, verdict string"
    sites_df = create_literal_df(
        spark, SITE_RULES + conflicting_rules + invalid_rules, schema
    )
    rules = compile_site_rules(sites_df).union(
        make_block_rules(spark, ["a-long-pattern", None, ""])
    )
    result = filter_urls(pages(spark, cases), rules)
    actual = result.select("url", "host", "path", "rule", "verdict").collect()
    assert {url: tuple(fields) for url, *fields in actual} == cases
    assert not uses_python_udf(result)


def test_pattern_syntax(spark):
    cases = {
        "http://ads.site.io/": "||ads.",
        "http://x.ADS.site.io/": "||ads.",
        "http://loads.site.io/ads.": None,
        "http://site.io/setup.exe": ".exe|",
        "http://site.io/setup.exe?x": None,
        "http://site.io/cart": "/cart^",
        "http://site.io/cart?id=1": "/cart^",
        "http://site.io/cartoon": None,
        "http://site.io/banner/a/b.gif": "/banner/*.gif",
        "ftp://site.io/": "|ftp:",
        "http://site.io/ftp:": None,
        "http://site.io/a+(b)[": "a+(b)[",
        "http://site.io/aab": None,
    }
    result = filter_urls(pages(spark, cases), make_block_rules(spark, cases.values()))
    assert dict(result.select("url", "rule").collect()) == cases


def test_index_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    urls_df = pages(
        spark,
        [
            f"http://{random_string('ab.', 6)}/{random_string('abB/-=', 9)}"
            for _ in range(400)
        ],
    )
    patterns = {
        rng.choice(["", "||", "|http://"])
        + random_string("aabb./-*^", 6)
        + rng.choice(["", "|"])
        for _ in range(400)
    }
    rules = make_block_rules(spark, patterns)
    matches_by_page = urls_df.join(rules, regexp_like("url", "regex")).groupBy(
        "page_id"
    )
    expected = dict(
        matches_by_page.agg(F.max(struct(F.length("rule"), "rule"))["rule"]).collect()
    )
    actual = filter_urls(urls_df, rules).select("page_id", "rule").dropna()
    assert dict(actual.collect()) == expected and len(set(expected.values())) > 30


def test_indexes_rule_by_its_rarest_complete_token(spark):
    tokens_df = create_literal_df(
        spark, [("com",), ("com",), ("shop",)], "token string"
    )
    index = build_rule_index(
        make_block_rules(spark, ["||shop.com/unseen", "*partial*"]), tokens_df
    )
    assert dict(index.select("rule", "token").collect()) == {
        "||shop.com/unseen": "shop",
        "*partial*": "",
    }


def test_preserves_duplicates_and_extra_columns_and_handles_empty_input(spark):
    urls_df = create_literal_df(
        spark, [(None, "http://a.io/")] * 300, "page_id long, url string"
    )
    result = filter_urls(
        with_clashing_columns(urls_df), make_block_rules(spark, []), default="block"
    )
    actual = result.select("address", "host", "verdict").collect()
    assert actual == [("mine", "a.io", "block")] * 300
    assert filter_urls(pages(spark, []), make_block_rules(spark, ["a"])).collect() == []


def test_report_matches_sql(spark, sample_dir):
    result = url_verdicts(spark, sample_dir)
    assert_matches_statement(
        result.drop("verdict", "pattern"), "longest_site_rule", sample_dir
    )
    verdict_by_rule = {host + path: verdict for host, path, verdict in SITE_RULES}
    for row in result.collect():
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.pattern else "allow"
        )
