"""Tests for URL classification. All URLs are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from accrue.llm.jobs import URL_RULES
from accrue.llm.urls import UrlRule, TermBlocklist, classify_url
from tests.llm.texts import collect_by_id, documents


def classify_urls(spark, urls, *args):
    pages_df = documents(spark, urls).withColumn("host", lit("clashes"))
    return collect_by_id(
        pages_df.withColumn("judged", classify_url("text", *args)), "judged"
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "x://com/de/://org/": ("com", "/de/://org/", "com/de/", "block"),
        "http://casino.org?/": ("casino.org", "", None, "block"),
        "http://É.com:80/de/\n": ("É.com:80", "/de/\n", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [row[:4] for row in classify_urls(spark, list(cases), URL_RULES)] == list(
        cases.values()
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://x.test/CASINO24": "block",
        "http://a.test/%63asino": "block",
        "http://cheap-pills.test/": "block",
        f"http://a.test/{'a/' * 200_000}viagra": "block",
        "http://pills.test/pills/pills": "allow",
        "http://free-farm.test/": "allow",
        "http://essex.test/specialist/alphabets": "allow",
    }
    assert [row.verdict for row in classify_urls(spark, list(cases))] == list(
        cases.values()
    )


def test_terms_match_brute_force(spark):
    rng = random.Random(0)
    weights = {"a": 1, "ab": 1, "ba": 2, "a-b": 2}
    urls = ["".join(rng.choices("aab-/1é", k=12)) for _ in range(500)]
    for url, row in zip(
        urls,
        classify_urls(spark, urls, [], TermBlocklist(["bab"], weights)),
        strict=True,
    ):
        terms = [
            t
            for t in sorted([*weights, "bab"])
            if re.search(f"(?<![abé]){t}(?![abé])", url)
        ]
        is_blocked = "bab" in terms or sum(map(weights.get, terms)) >= 3
        assert (row.terms, row.verdict) == (terms, "block" if is_blocked else "allow")


def test_handles_tied_rules_empty_blocklist_and_empty_input(spark):
    rules = [UrlRule("block", "b", "/xy"), UrlRule("allow", "a.b", "/")]
    actual = classify_urls(spark, ["s://a.b/xy"] * 2, rules, TermBlocklist([], {}))
    assert [row.rule for row in actual] == ["b/xy"] * 2
    assert classify_urls(spark, []) == []
