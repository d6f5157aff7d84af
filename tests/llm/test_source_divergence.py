"""Divergence of sources against a direct computation with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from branchlens.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term int, share int"


def by_hand(rows, least_docs, top_terms):
    langs = defaultdict(lambda: defaultdict(list))
    for _, text, lang, source, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        langs[lang or ""][source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
    out = []
    for lang, sources in langs.items():
        seen = Counter(t for docs in sources.values() for d in docs for t in set(d))
        kept = {t for t, n in seen.items() if n >= least_docs}
        counts = {s: Counter(t for d in docs for t in d if t in kept) for s, docs in sources.items()}
        whole = sum(counts.values(), Counter())
        share = lambda c, t: 1 + 10**9 * (c[t] + 1) // (c.total() + len(kept))
        f = lambda p, q: (p - q) ** 2 // q
        for source, own in counts.items():
            pairs = [(-sum(f(share(own, t), share(c, t)) for t in kept), s.encode()) for s, c in counts.items() if s != source]
            terms = [(-f(share(own, t), share(whole, t)), t.encode()) for t in own if share(own, t) > share(whole, t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out += [(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("source_block,term_block", [(32, 16_384), (2, 6)])
def test_equals_direct_computation(spark, source_block, term_block):
    rng = random.Random(8)
    words = ["Tea", "tea", "ÄHRE", "ähre", "Zug", "rail_way", "don't", "naïve", "日本", "x1y", "😀"] + [f"w{c}" for c in "abcdefghij"]
    rows = [
        (i, rng.choice([None, "", " 12 "]) if i % 9 == 0 else " ".join(rng.choices(words, k=rng.randint(1, 40))), rng.choice(["en", "de", None]), rng.choice(["s1", "s10", "s2", "é", None, "z"]), 1, 2)
        for i in range(200)
    ]
    rows += rows[:5] + [(900, "tea " * 50_000, "en", "hot", 1, 2), (901, None, "fr", "silent", 1, 2), (902, "mot", "fr", "one", 1, 2)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = source_divergence(docs, least_docs=3, top_terms=4, source_block=source_block, term_block=term_block)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, 3, 4)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
