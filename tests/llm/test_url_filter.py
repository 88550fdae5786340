"""URL verdicts against plain rules, and their spread over aliases. Pages are made up."""

import re
from urllib.parse import urljoin

import pytest

from eventide.llm.jobs import URL_RULES, url_verdicts
from eventide.llm.url_filter import declared_targets, judge_urls
from tests.conftest import data_dir


def plain(url):
    m = re.match(r"[\s\S]*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rules_equal_plain_matching(spark, scale):
    urls = {r.page_id: plain(r.url) for r in spark.read.parquet(f"{data_dir(scale)}/pages.parquet").collect()}
    rows = url_verdicts(spark, data_dir(scale)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = urls[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_targets_relative_to_the_page(spark):
    links = ["page.html", "../a", "?id=3", "./b/../c?x=../y", "/d/./e/..", "../../../up", "..", ".", "#part", "//h.net/z", "http://h.net/q", "f?to=http://h.net/"]
    sources = ["http://s.net/one/two/three?k=1", "http://s.net/one/", "http://s.net/top"]
    pages = [(s, f'<link rel="canonical" href="{to}">') for s in sources for to in links] + [(sources[0], '<link rel=canonical href="mailto:a">'), ("bare", "<link rel=canonical href=x>")]
    got = declared_targets(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(map(tuple, got)) == sorted((s, urljoin(s, to)) for s in sources for to in links)
    rules = spark.createDataFrame([("s.net", "/one/a", "block")], "host string, path string, verdict string")
    pages = [(1, "http://s.net/one/a", None), (2, "http://s.net/one/two/x", '<link rel=canonical href="../a">'), (3, "http://s.net/one/y", '<meta http-equiv=refresh content="0; url=a">')]
    assert {r.verdict for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()} == {"block"}


def test_decisions_reach_aliases(spark):
    canonical = lambda to: f'<html><LINK href="{to}" rel=canonical></html>'
    pages = [
        (1, "https://bad.net/x", None), (2, "http://copy.net/a", canonical("https://www.bad.net/x/")), (3, "http://m.copy.net/a/index.html?utm_source=f#t", ""),
        (4, "https://far.net/", '<meta http-equiv="refresh" content="0; url=http://copy.net/a">'),
        (5, "https://good.net/ok", canonical("/other")), (6, "https://good.net/other", None), (7, "http://mixed.net/", canonical("//bad.net/y")),
        (8, "http://mixed.net/2", canonical("http://mixed.net")), (9, "http://mixed.net/?id=2", None), (10, None, canonical("http://bad.net/x")),
        (11, "bad.net/x", None), (12, "http://old.net/1", None), (12, "http://old.net/1", None), (None, "HTTP://BAD.NET", "x" * 100000),
    ]
    rules = [("bad.net", "/", "block"), ("good.net", "/ok", "allow"), ("good.net", "/other", "block"), ("mixed.net", "/2", "allow"), ("d.net", "", "block")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as plain", "3 as component")
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    moved = spark.createDataFrame([("http://old.net/1", "http://far.net/"), (None, "http://far.net")], "a string, b string")
    got = {(r.page_id, r.verdict) for r in judge_urls(df, rules, moved).collect()}
    assert got == {(1, "block"), (2, "block"), (3, "block"), (4, "block"), (5, "allow"), (6, "block"), (7, "allow"), (8, "allow"),
                   (9, "allow"), (10, "allow"), (11, "allow"), (12, "block"), (None, "allow")}
    assert judge_urls(df, rules, moved).count() == len(pages) and judge_urls(df.limit(0), rules).collect() == []
