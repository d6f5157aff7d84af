"""URL filters against a plain search through all entries."""

from __future__ import annotations

import itertools
import random

import pytest

from branchlens.llm.url_filter import judge_urls

ENTRIES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("WWW.example.com", "/en", "block"),
    ("net", "/es/", "block"), ("net", "/es/", "allow"), ("net", "/es/", "block"), ("org", None, "block"), ("a.org", "", "allow"),
    ("org", "/x", "allow"), ("b.org", "/", "block"), ("com", "/en//", "block"), (None, "/", "block"), ("de", "/", None),
]


def by_hand(url, entries, default="allow"):
    url = url or ""
    rest = url.split("://", 1)[1] if "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fitting = [
        (len(h) + len(p or ""), len(h), action, h.lower() + (p or "")) for h, p, action in entries
        if h and action and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")
    ]
    best = max(fitting, default=(0, 0, default, None))
    return host, path, best[3], best[2]


@pytest.mark.parametrize("trie_entries", [1000, 3])
def test_longest_entry_wins_as_in_a_plain_search(spark, trie_entries):
    hosts = ["com", "example.com", "www.example.com", "wwwexample.com", "m.www.EXAMPLE.com", "x.net", "a.org", "b.org", "B.a.org", "de", "", "com.", "ÄB.com", "example.com:80"]
    paths = ["", "/", "/en", "/en/", "/en/7?x=/es/", "/en//", "/english", "/es/a#b", "/x/y", "?q=://", "#/en/", "/" + "a/" * 3000]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "example.com/en/", "://com/", "a\n://com/\n/x", "ftp://com/en/://net/es/"]
    random.Random(1).shuffle(urls)
    rows = [(i % 200, url, "rule", 1) for i, url in enumerate(urls)]  # some ids come twice
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, best int")
    entries = spark.createDataFrame(ENTRIES, "host string, path string, action string")
    found = judge_urls(pages, entries, trie_entries=trie_entries)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(((i, *by_hand(url, ENTRIES)) for i, url, *_ in rows), key=key)


def test_no_pages_and_no_entries(spark):
    pages, entries = spark.createDataFrame([(None, "http://a.com/")], "page_id long, url string"), spark.createDataFrame(ENTRIES, "host string, path string, action string")
    assert judge_urls(pages.where("false"), entries).collect() == []
    assert [tuple(r) for r in judge_urls(pages, entries.where("false"), default="block").collect()] == [(None, "a.com", "/", None, "block")]
