"""The URL filter against a plain loop over the rules. All hosts are made up for the test."""

import re

import pytest

from vatio.llm.url_filter import judge_urls

RULES = [
    ("net", "/", "block"), ("Example.net", "/en/", "allow"), ("example.com", "/de", "block"), ("a.b.example.com", "", "allow"),
    ("b.example.com", "/x", "block"), ("example.org", "/p", "block"), ("example.org", "/p", "allow"), (None, "/", "block"), ("", "/", "block"), ("org", "/", None),
]
URLS = [
    None, "", "no scheme.net/", "http://", "http://net/", "http://net", "https://x.NET/a?b#c", "http://www.example.net/en/1", "http://example.net/EN/1",
    "http://notexample.net/en/", "ftp://user@example.com:80/de/", "http://m.example.com/de?x=/de/", "http://m.example.com/dé", "http://example.com?x=http://a.net/",
    "http://a.b.example.com/x/y", "http://b.example.com/x", "http://b.example.com/x", "http://.net/", "http://net./", "http://é.net/ü/\n/z", "HTTP://EXAMPLE.ORG/p/q",
    "http://" + "a." * 5000 + "net/" + "b/" * 20000, "see http://x.net/ and http://y.org/", "http://example.org/#/p",
]


def judged(url):
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [
        (len(h) + len(p), len(h), v, h.lower() + p) for h, p, v in RULES
        if h and v and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    _, _, verdict, rule = max(fitting, default=(0, 0, "allow", None))
    return host, path, rule, verdict


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_equals_loop_over_rules(spark, rules):
    rows = [(k if k else None, url, "clash", "clash", 1) for k, url in enumerate(URLS)]
    urls = spark.createDataFrame(rows, "page_id bigint, url string, host string, rule string, row int")
    expected = sorted([(str(k), *judged(url)) for k, url, *_ in rows], key=str)
    assert sorted([(str(r[0]), *r[1:]) for r in judge_urls(urls, rules).collect()], key=str) == expected


def test_empty_tables(spark, rules):
    none = spark.createDataFrame([], "page_id bigint, url string")
    assert judge_urls(none, rules).count() == 0
    one = spark.createDataFrame([(1, "http://x.net/")], "page_id bigint, url string")
    assert [tuple(r) for r in judge_urls(one, rules.limit(0), default="block").collect()] == [(1, "x.net", "/", None, "block")]


def test_no_python_runs(spark, rules):
    urls = spark.createDataFrame([(1, "http://x.net/")], "page_id bigint, url string")
    plan = judge_urls(urls, rules)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
