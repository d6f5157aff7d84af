"""Periodic runs against a search through all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from branchlens.llm.periodic_runs import collapse_runs, find_runs, run_report


def by_hand(words, least, periods):
    """All runs: for each period, the longest stretches that keep it; of equal stretches the smallest period."""
    found, n = {}, len(words)
    for q in range(1, n // periods + 1):
        i = 0
        while i < n - q:
            start = i
            while i < n - q and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, periods * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted((start, length, q) for (start, length), q in found.items())


def _texts(rng, count):
    for _ in range(count):
        letters = rng.choice([1, 2, 2, 3, 5, 20])
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.randrange(letters) for _ in range(rng.randint(1, 15))]
            at = rng.randint(0, len(words))
            words[at:at] = [unit[i % len(unit)] for i in range(rng.randint(1, 6 * len(unit) + 20))]
        yield words


@pytest.mark.parametrize("least", [6, 9, 24])
def test_runs_equal_brute_force(least):
    runs = 0
    for words in _texts(random.Random(least), 500):
        expected = by_hand(words, least, 3)
        assert [tuple(r) for r in find_runs(np.array(words, dtype=np.int64), least, 3).tolist()] == expected, words
        runs += len(expected)
    assert runs > 50


def test_long_repetitive_texts():
    n = 200_000
    assert find_runs(np.zeros(n, dtype=np.int64), 24, 3).tolist() == [[0, n, 1]]
    unit = np.random.default_rng(1).integers(0, 3000, n // 4)
    assert find_runs(np.tile(unit, 4), 24, 3).tolist() == [[0, n, n // 4]]


def _expected(doc_id, text):
    words = "".join(" " if c in " \t\n\v\f\r" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    runs = by_hand(words, 24, 3)
    dropped = {i for s, l, q in runs for i in range(s + q, s + l)}
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    return (
        doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
        digest("".join(f"{s},{l},{q}\n" for s, l, q in runs)), digest(" ".join(w for i, w in enumerate(words) if i not in dropped)),
    )


def test_report_of_odd_rows(spark):
    say = lambda words: " ".join(f"w{x}" for x in words)
    texts = [None, "", " \n", "one", "a " * 24, "a " * 23, "a b " * 30, "é\tÉ x\r\n" * 12, "x " * 30 + "y " * 30 + "end", "ab\x1cc " * 9 + "ab\x1cc\x85 d " * 40]
    texts += [say(words) for words in _texts(random.Random(2), 60)] + ["lorem ipsum dolor " * 20_000]
    rows = [(None if i == 3 else i // 2, text, "r", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, best int").repartition(3)
    key = lambda r: tuple((v is not None, v) for v in r)
    found = sorted((tuple(r) for r in run_report(collapse_runs(docs)).collect()), key=key)
    expected = sorted((_expected(i, text) for i, text, *_ in rows[:-1]), key=key)
    long = [r for r in found if r[2:5] == (0, 60_000, 3)]
    assert len(long) == 1 and long[0][5] == 20_000_000
    assert [r for r in found if r not in long] == expected


def test_no_documents_and_too_short_runs(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert run_report(collapse_runs(docs)).collect() == []
    with pytest.raises(ValueError, match="periods"):
        collapse_runs(docs, least_periods=2)
