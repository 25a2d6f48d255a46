"""URL rules on addresses made up for the test."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from clientele.llm.url_filter import filter_urls, mine_rules

URLS = {
    "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "https://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
    "https://notexample.org/es/2": ("notexample.org", "/es/2", "org/", "allow"),
    "http://x.com/fr/1": ("x.com", "/fr/1", "com/fr/", "allow"),
    "http://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
    "http://cheap-pills.net/a": ("cheap-pills.net", "/a", None, "block"),
    "http://news.net/pills": ("news.net", "/pills", None, "allow"),
    "http://a.org": ("a.org", "", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_and_mined_combinations(spark):
    labelled = [(f"http://cheap-pills{'.net' if k % 2 else '.info'}/p/{k}", True) for k in range(20)]
    labelled += [(f"http://news.net/p/{k}", k == 3) for k in range(60)] + [(None, True), ("http://news.net/", None)]
    mined = mine_rules(spark.createDataFrame(labelled, "url string, rejected boolean"), min_urls=4)
    assert {t for r in mined.collect() for t in r.tokens} >= {"host:cheap", "host:pills"}
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(URLS)] + [(0, list(URLS)[0], "old")], "page_id long, url string, host string")
    got = filter_urls(pages, mined).collect()
    assert len(got) == len(URLS) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[r.url], r.url
    assert filter_urls(pages.filter(F.lit(False)), mined).count() == 0
    assert mine_rules(spark.createDataFrame([], "url string, rejected boolean")).count() == 0


def test_same_evidence_at_any_size(spark):
    def verdicts(others):
        urls = spark.range(others).selectExpr("concat('http://h', translate(id % 50, '0123456789', 'abcdefghij'), '.net/ok/', id) url", "false rejected")
        for url, n, rejected in (("http://bad.net/x/", 12, True), ("http://once.net/x/", 1, True), ("http://mixed.net/en/", 12, True), ("http://mixed.net/fr/", 12, False),
                                 ("http://other.net/en/", 12, False)):
            urls = urls.unionByName(spark.range(n).select(F.concat(F.lit(url), "id").alias("url"), F.lit(rejected).alias("rejected")))
        pages = spark.createDataFrame([(f"http://{x}/9",) for x in ("bad.net/y", "once.net/y", "mixed.net/en", "mixed.net/fr", "other.net/en")], "url string")
        return {r.url[7:-2]: r.verdict for r in filter_urls(pages, mine_rules(urls), rules=()).collect()}

    want = {"bad.net/y": "block", "once.net/y": "allow", "mixed.net/en": "block", "mixed.net/fr": "allow", "other.net/en": "allow"}
    assert verdicts(100) == want
    assert verdicts(40_000) == want


def test_verdicts_equal_a_count_of_every_combination(spark):
    rng = random.Random(1)
    words = ["alpha", "beta", "gamma", "delta", "omega"]
    labelled = []
    for _ in range(150):
        path = sorted(w for w in words if rng.random() < 0.5)
        labelled.append((f"http://h.net/{'-'.join(path)}{'-twin' if 'beta' in path else ''}", rng.random() < (0.9 if {"alpha", "beta"} <= set(path) else 0.3)))
    tokens = lambda url: {"host:h", "host:net"} | {f"path:{w}" for w in url[13:].split("-") if w}
    seen = [(tokens(u), bad) for u, bad in labelled]
    pages = [f"http://h.net/{'-'.join(p)}" for n in range(6) for p in combinations([*words, "twin"], n)]

    def blocked(url):
        for n in range(1, 6):
            for part in combinations(sorted(tokens(url)), n):
                hits = [bad for has, bad in seen if set(part) <= has]
                if sum(hits) >= 8 and sum(hits) / len(hits) >= 0.6:
                    return True
        return False

    mined = mine_rules(spark.createDataFrame(labelled, "url string, rejected boolean"), min_urls=8)
    got = {r.url: r.verdict for r in filter_urls(spark.createDataFrame([(u,) for u in pages], "url string"), mined, rules=()).collect()}
    assert got == {u: "block" if blocked(u) else "allow" for u in pages} and set(got.values()) == {"block", "allow"}


def test_copies_of_a_long_address(spark):
    url = "http://h.net/" + "-".join(a + b for a in "abcdefgh" for b in "vwxyz")  # 40 words
    labelled = spark.createDataFrame([(url, k < 14) for k in range(20)], "url string, rejected boolean")
    mined = mine_rules(labelled)
    assert mined.select("items").distinct().count() == 1
    assert filter_urls(labelled.select("url"), mined, rules=()).filter("verdict = 'block'").count() == 20
