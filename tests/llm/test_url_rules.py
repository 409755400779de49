"""Verdicts on web addresses: hand-made cases, and SQL over the tables."""

from __future__ import annotations

import pytest

from tablekit.llm import queries, url_rules
from tests.oracle import assert_same

CASES = {
    "https://a.Example.ORG/es/1?q#x": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "https://example.org/es": ("example.org", "/es", "org/", "allow"),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://notexample.org/en/17": ("notexample.org", "/en/17", "org/", "allow"),
    "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
    "http://b.com?/de/": ("b.com", "", None, "allow"),
    "http://org#/": ("org", "", None, "allow"),
    "x://y://b.com/de/": ("y:", "//b.com/de/", None, "allow"),
    "b.com/de/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "http://b.com/de/" + "long/" * 20_000: ("b.com", "/de/" + "long/" * 20_000, "com/de/", "block"),
    "http://" + "a." * 20_000 + "com/de/": ("a." * 20_000 + "com", "/de/", "com/de/", "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_the_longest_fitting_rule_decides(spark):
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate([*CASES, None])], "page_id long, url string, rule string")
    rules = spark.createDataFrame([*queries.URL_RULES, ("com/de/", "allow"), (None, "block")], "rule string, verdict string")
    found = {r.page_id: tuple(r)[2:] for r in url_rules.judge(pages, rules).collect()}
    assert found == dict(enumerate([*CASES.values(), CASES[None]]))
    none = url_rules.judge(pages, rules.limit(0), otherwise="block").select("rule", "verdict").distinct()
    assert [tuple(r) for r in none.collect()] == [(None, "block")]
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_rules_for_hosts_alone_hold_for_every_path(spark):
    pages = spark.createDataFrame([("http://a.b.c",), ("http://b.c/x",), ("http://c/x",)], "url string")
    rules = spark.createDataFrame([("B.c", "block")], "rule string, verdict string")
    assert [r.verdict for r in url_rules.judge(pages, rules).orderBy("url").collect()] == ["block", "block", "allow"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_verdicts_match_sql(spark, folder, request):
    source = request.getfixturevalue(folder)
    assert_same(queries.url_verdicts(spark, source), source, queries.URL_VERDICTS_SQL)
