"""URL rules against plain string comparisons."""

from __future__ import annotations

import pytest

from khata.llm.url_rules import UrlRule, judge_urls

RULES = [UrlRule("com", "/", True), UrlRule("example.com", "/en/", False), UrlRule("www.example.com", "/en/", True),
         UrlRule("net", "/es/", False), UrlRule("a.net", "/es", True), UrlRule("org", "", False), UrlRule("b.org", "", True)]
URLS = ["http://www.example.com/en/1", "http://WWW.Example.COM/en/1?x#y", "https://example.com/en/", "https://example.com/EN/",
        "http://badexample.com/en/x", "http://a.example.com/en/x", "http://com/", "http://com", "http://x.com?q=/en/", "ftp://b.a.net/estate",
        "http://a.net/es/1", "http://c.net/es/1", "http://c.net/es", "http://org", "http://x.org/any", "http://x.b.org#top", "http://org.de/",
        "http://example.com:80/en/", "no address", "", None, "http://", "http:///en/", "a://b.org/://example.com/en/", "http://é.com/ü/" + "x" * 50_000,
        "http://www.example.com/en/1", "http://x.com/a\nb"]


def parts(url):
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    path = rest[cut:]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), path[:min([path.find(c) for c in "?#" if c in path] or [len(path)])]


def judged(url):
    host, path = parts(url)
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: (len(r.text), len(r.host)), default=None)
    return host, path, best and best.text, "block" if best and not best.allow else "allow"


def test_every_url_gets_the_verdict_of_its_longest_rule(spark):
    pages = spark.createDataFrame([(i, u, "clash", "x") for i, u in enumerate(URLS)], "page_id int, url string, verdict string, `a.b` string")
    found = judge_urls(pages.repartition(3), RULES)
    assert found.columns == ["page_id", "url", "a.b", "host", "path", "rule", "verdict"]
    rows = {r.page_id: tuple(r)[3:] for r in found.collect()}
    assert rows == {i: judged(u) for i, u in enumerate(URLS)}


def test_repeated_rows_stay_and_empty_inputs_give_defined_results(spark):
    pages = spark.createDataFrame([(None, "http://x.com/"), (None, "http://x.com/"), (1, None)], "page_id int, url string")
    assert sorted((r.rule or "", r.verdict) for r in judge_urls(pages, RULES).collect()) == [("", "allow"), ("com/", "allow"), ("com/", "allow")]
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {(r.rule, r.verdict) for r in judge_urls(pages, []).collect()} == {(None, "allow")}


@pytest.mark.parametrize("path, good, bad", [
    ("/a*/print", ["http://x.de/a/print", "http://x.de/abc/d/printed"], ["http://x.de/print", "http://x.de/b/a/print"]),
    ("/*.pdf", ["http://y.fr/q.pdf"], ["http://y.fr/qpdf"]),
])
def test_stars_and_rules_for_every_host(spark, path, good, bad):
    pages = spark.createDataFrame([(u,) for u in good + bad], "url string")
    blocked = {r.url for r in judge_urls(pages, [UrlRule("", path, False)]).collect() if r.verdict == "block"}
    assert blocked == set(good)


def test_a_rule_is_looked_up_by_whole_tokens_only():
    assert UrlRule("example.com", "/en", True).tokens() == ["example", "com"]
    assert UrlRule("example.com", "/en/a*b/c/", True).tokens() == ["example", "com", "en", "c"]
    assert UrlRule("", "/x", True).tokens() == [""]
