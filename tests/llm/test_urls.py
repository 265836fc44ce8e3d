"""Url rules and the spread of trust over links."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from fareway.llm.host_trust import UrlRule, host_of, judge_urls, path_of, spread, with_rules
from fareway.llm.tasks import URL_RULES, url_verdicts
from fareway.llm.workspace import Workspace
from tests.llm.plain import LOWER


def _plain_rule(url: str | None, rules: list[UrlRule]) -> tuple[str, str, str | None, str | None]:
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
    fits = [(len(r.host + r.path), r.host + r.path, r.verdict) for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_match_a_plain_reading(spark, data_root):
    odd = ["HTTP://A.Example.ORG/es/x", "x://example.org/en/1?q#f", "http://org", "http://org/", "no scheme", "", None, "a://c.com?x=/de/", "a://b.com/de/://c.org/", "//x.com/de/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(odd)], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, URL_RULES).collect()}
    for i, url in enumerate(odd):
        host, path, rule, verdict = _plain_rule(url, URL_RULES)
        assert found[i] == (host, path, rule, verdict or "allow")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    rows = url_verdicts(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(urls)
    assert all((r.host, r.path, r.rule) == _plain_rule(urls[r.page_id], URL_RULES)[:3] for r in rows)


def test_rules_are_applied_where_urls_are_read(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").select("page_id", "url", F.lit(None).cast("string").alias("html"))
    rules = [*URL_RULES, UrlRule("block", "a.b.example.org", "/"), UrlRule("allow", "example.org", "/es/x"), UrlRule("block", "example.org", "/es/x")]
    plan = with_rules(pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), rules)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Python" not in plan
    urls = ["http://x.a.b.example.org/es/x", "http://b.example.org/es/xy", "http://a.b.example.org.net/", "http://org.org/"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("html", F.lit(None)), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: (*(p := _plain_rule(u, rules))[:3], p[3] or "allow") for i, u in enumerate(urls)}
    assert {r.rule for r in judge_urls(pages, []).collect()} == {None}


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    rules = [UrlRule("block", "bad.test", "/"), UrlRule("allow", "good.test", "/")]
    link = '<a class=x HREF="https://{}/p">x</a><a href="/own">y</a>'.format
    pages = [(1, "http://bad.test/", None), (2, "http://good.test/", link("Friend.test")), (3, "http://friend.test/a", "<p>x"), (4, "http://farm.test/a", link("bad.test") * 3), (5, "http://alone.test/", "")]
    found = {r.host: r.verdict for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found == {"bad.test": "block", "good.test": "allow", "friend.test": "allow", "farm.test": "block", "alone.test": "allow"}


def test_hosts_with_allowed_and_blocked_pages_spread_both(spark):
    rules = [UrlRule("block", "test", "/bad/"), UrlRule("allow", "test", "/good/")]
    link = '<a href="http://{}/">x</a>'.format
    mostly_bad = [(i, f"http://mixed.test/{part}/{i}", None) for i, part in enumerate(["bad", "bad", "good", "other"])]
    mostly_good = [(10 + i, f"http://fine.test/{part}/{i}", None) for i, part in enumerate(["good", "good", "bad", "other"])]
    pages = [*mostly_bad, *mostly_good, (20, "http://farm.test/", link("mixed.test")), (21, "http://fan.test/", link("fine.test")), (22, "http://alone.test/", None)]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert [rows[i].verdict for i in range(4)] == ["block", "block", "allow", "block"]
    assert [rows[i].verdict for i in range(10, 14)] == ["allow", "allow", "block", "allow"]
    assert np.allclose([rows[3].trust, rows[3].distrust, rows[13].trust, rows[13].distrust], [0.15 / 4, 0.15 / 2, 0.15 / 2, 0.15 / 4])
    assert np.allclose([rows[20].distrust, rows[21].distrust], [0.85 * 0.15 / 2, 0.85 * 0.15 / 4])
    assert rows[22].verdict == "allow" and rows[22].trust == rows[22].distrust == 0


def test_spread_reaches_hosts_behind_many_links(spark):
    # Each of the 2,000 hosts that link to the blocked one gets a tiny share of its distrust.
    links = [(f"near{i}", "bad", 1) for i in range(2000)] + [("far", "near0", 1), ("farther", "far", 1)]
    found = spread(spark.createDataFrame([("bad", "distrust")], "host string, kind string"), spark.createDataFrame(links, "source string, target string, n long"), Workspace(spark, "test"))
    rows = {r.host: r.distrust for r in found.collect()}
    assert len(rows) == 2003
    assert np.allclose([rows["near0"], rows["far"], rows["farther"]], [0.15 * 0.85**i / 2000 for i in (1, 2, 3)], rtol=1e-5, atol=0)


def test_spread_is_a_personalised_pagerank(spark):
    rng = np.random.default_rng(1)
    n = np.triu(rng.integers(0, 4, (8, 8)), 1) + np.tril(rng.integers(0, 2, (8, 8)), -1)
    links = [(str(a), str(b), int(n[a, b])) for a in range(8) for b in range(8) if n[a, b]]
    found = spread(spark.createDataFrame([("0", "trust"), ("5", "distrust")], "host string, kind string"), spark.createDataFrame(links, "source string, target string, n long"), Workspace(spark, "test"))
    rows = {r.host: (r.trust, r.distrust) for r in found.collect()}
    for kind, seed, ways in ((0, 0, n), (1, 5, n.T)):
        share = 0.85 * ways / np.maximum(ways.sum(1, keepdims=True), 1)
        exact = np.linalg.solve(np.eye(8) - share.T, 0.15 * np.eye(8)[seed])
        assert np.allclose([rows.get(str(i), (0, 0))[kind] for i in range(8)], exact, atol=2e-3)
