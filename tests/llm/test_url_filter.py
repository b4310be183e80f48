from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.url_filter import cascade, judge_urls, listed_in

LISTED = {"com/": "allow", "a.com/en/": "block", "www.a.com/en/": "allow", "net/es/": "block", "b.net/es/x/": "allow", "casino": "block"}


def direct(url):
    """Every rule tried for the url."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    host, path = host.replace("WWW", "www"), slash + path
    fits = []
    for rule, verdict in LISTED.items():
        domain, slash, folder = rule.partition("/")
        if slash and (host == domain or host.endswith("." + domain)) and path.startswith("/" + folder):
            fits.append((len(rule), rule, verdict))
    if fits:
        return host, path, *max(fits)[1:]
    return host, path, None, "block" if "casino" in host.replace("-", ".").split(".") else "allow"


def check(spark, listed_at_most):
    rng = random.Random(5)
    hosts = ["com", "a.com", "WWW.a.com", "xa.com", "b.net", "c.b.net", "net", "casino-win.org", "casinos.org", "my.casino.com", "", "É.net", "a..com"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/es/", "/es/x/y", "/es/x", "//en/", "/es/x/?q=/", "#/en/", "?/en/", "/en/#top\nline"]
    urls = [f"http{rng.choice(['', 's'])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "a.com/en/", "://a.com/en/x", "http://a.com/en/http://net/es/", "http://" + "a." * 5000 + "com" + "/en" * 5000, urls[3]]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id int, url string, rule string, host string")
    listed = spark.createDataFrame([*LISTED.items(), ("com/", "block"), ("com/", "allow"), (None, "block"), ("x", None)], "key string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, listed, listed_at_most).collect()}
    assert got == {i: direct(u) for i, u in enumerate(urls)}


def test_urls_equal_a_direct_search(spark):
    check(spark, 1000)


def test_long_lists_give_the_same(spark):
    check(spark, 1)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    listed = spark.createDataFrame([("com/", "block")], "key string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, listed.limit(0)).collect()] == [(1, "a.com", "/", None, "allow")]
    assert judge_urls(pages.limit(0), listed).count() == 0


@pytest.mark.parametrize("expected", [20_000, 1])
def test_cascade_is_exact(spark, expected):
    """Also when the first filter is far too small for the number of other entries."""
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("entry"))
    listed = universe.filter("entry % 97 = 3")
    filters = cascade(listed, listed.count(), universe, expected)
    assert len(filters) > 1
    found = universe.filter(listed_in(filters, F.col("entry")))
    assert sorted(r.entry for r in found.collect()) == sorted(str(i) for i in range(20_000) if i % 97 == 3)
