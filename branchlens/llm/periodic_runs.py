"""Runs of words that repeat with a fixed period, found on a grammar of the text.

A run is a stretch of words in which words one period apart are equal, long enough to
hold several periods, and extended by no neighbouring word.

1. Every pair of neighbouring words inside a run occurs again.  Only stretches of such
   pairs are looked at further; most texts have none.
2. Re-Pair replaces pairs that occur repeatedly by a new symbol, the most frequent
   first, until none is left.  What remains is joined neighbour by neighbour, so each
   stretch ends as one symbol.
3. Every run crosses the middle of some symbol, between the two parts it was made of.
   Runs across that middle are computed once for each symbol, in its first place.
4. They are carried over to all other places of the symbol.  Where a neighbouring word
   extends one, the piece belongs to a longer run that a larger symbol gives, so only
   maximal runs are kept.

Texts are worked on one by one inside tasks; time grows with ``n log n`` for ``n`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair, equal for equal pairs."""
    return np.unique(left * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1]


def _repeated_stretches(words: np.ndarray, least: int) -> list[tuple[int, int]]:
    """The stretches of at least ``least`` words in which every pair of neighbours occurs elsewhere too."""
    if len(words) < least:
        return []
    names = _names(words[:-1], words[1:])
    edge = np.diff(np.bincount(names)[names] > 1, prepend=False, append=False).nonzero()[0]
    return [(a, b + 1) for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()) if b + 1 - a >= least]


def _frequent_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Places of pairs to replace: repeated ones, of two that overlap the more frequent."""
    names = _names(left, right)
    count = np.bincount(names)
    order = np.empty(len(count), dtype=np.int64)
    order[np.argsort(-count, kind="stable")] = np.arange(len(count))
    rank = np.where(count[names] > 1, order[names], len(count))
    # Equal pairs in a row (one symbol repeated) form a group, which takes every other place.
    new = np.concatenate(([True], rank[1:] != rank[:-1]))
    group = np.cumsum(new) - 1
    start, best = np.flatnonzero(new), rank[new]
    wins = (best < np.concatenate(([len(count)], best[:-1]))) & (best < np.concatenate((best[1:], [len(count)])))
    places = np.flatnonzero(wins[group] & ((np.arange(len(rank)) - start[group]) % 2 == 0))
    taken = np.bincount(names[places], minlength=len(count))
    return places[taken[names[places]] > 1]


def _same(x: np.ndarray, a: int, b: int, limit: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on are equal, going up (``step`` 1) or down (-1), at most ``limit``."""
    done, size = 0, 64
    while done < limit:
        size = min(size, limit - done)
        i, j = a + step * done, b + step * done
        if step > 0:
            differ = x[i : i + size] != x[j : j + size]
        else:
            differ = (x[i - size + 1 : i + 1] != x[j - size + 1 : j + 1])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done += size
        size *= 4
    return limit


def _across(x: np.ndarray, grams: np.ndarray, low: int, middle: int, high: int, least: int, periods: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of the runs across ``middle`` within ``x[low:high]``.

    On its longer side a run holds a period and a sixth of ``least`` more words, so the
    gram next to the middle on that side recurs one period away.  ``grams`` numbers them.
    """
    gram = len(x) - len(grams) + 1
    longest = (high - low) // periods
    up = np.empty(0, dtype=np.int64)
    down = up
    if middle + gram <= high:
        up = np.flatnonzero(grams[middle + 1 : min(middle + longest, high - gram) + 1] == grams[middle]) + 1
    if middle - gram >= low:
        at = middle - gram
        down = np.flatnonzero(grams[max(at - longest, low) : at][::-1] == grams[at]) + 1
    found = []
    for candidates, upwards in ((up, True), (down, False)):
        while len(candidates):
            q, candidates = int(candidates[0]), candidates[1:]
            a = middle if upwards else middle - q
            start = a - _same(x, a - 1, a + q - 1, a - low, -1)
            end = a + q + _same(x, a, a + q, high - a - q, 1)
            if end - start >= max(least, periods * q):
                found.append((start, end, q))
                # A multiple of the period within this run gives the same run again.
                far = middle + candidates < end if upwards else middle - 1 - candidates >= start
                candidates = candidates[~(far & (candidates % q == 0))]
    return found


def find_runs(words: np.ndarray, least: int, periods: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in ``words`` (numbers from 0), by start and period."""
    found = []
    for first, last in _repeated_stretches(words, least):
        x = words[first:last]
        padded = np.concatenate(([-1], x, [-2]))
        grams, gram = x, 1
        while 12 * gram <= least:
            grams, gram = _names(grams[:-gram], grams[gram:]), 2 * gram
        symbols, at, size = x, np.arange(len(x)), np.ones(len(x), dtype=np.int64)
        repeating = True
        while len(symbols) > 1:
            places = _frequent_pairs(symbols[:-1], symbols[1:]) if repeating else np.empty(0, dtype=np.int64)
            if not len(places):
                repeating = False
                places = np.arange(0, len(symbols) - 1, 2)
            made = _names(symbols[places], symbols[places + 1])
            low, middle = at[places], at[places + 1]
            high = middle + size[places + 1]
            big = np.flatnonzero(high - low >= least)
            for symbol, k in zip(*np.unique(made[big], return_index=True)):
                k = big[k]
                runs = _across(x, grams, int(low[k]), int(middle[k]), int(high[k]), least, periods)
                if runs:
                    shift = low[made == symbol] - low[k]
                    for start, end, q in runs:
                        starts, ends = start + shift, end + shift
                        whole = (padded[starts] != padded[starts + q]) & (padded[ends + 1] != padded[ends + 1 - q])
                        found.append(np.stack([starts[whole] + first, np.full(whole.sum(), end - start), np.full(whole.sum(), q)], axis=1))
            size[places] += size[places + 1]
            symbols = symbols.copy()
            symbols[places] = int(symbols.max()) + 1 + made
            symbols, at, size = (np.delete(v, places + 1) for v in (symbols, at, size))
    if not found:
        return np.empty((0, 3), dtype=np.int64)
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))]  # of equal stretches the smallest period


def collapse(text: bytes | None, least: int, periods: int) -> tuple[np.ndarray, bytes]:
    """The runs of a text, and its words joined by blanks with only the first period of each run."""
    words = (text or b"").split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64), least, periods)
    if len(runs):
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return runs, b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """``doc_id, runs, text`` for every row of ``docs``.

    ``runs`` lists the periodic runs as ``start, length, period`` in words, by start and
    then period; ``text`` has its words joined by single blanks, of each run only the first
    period.  Words are runs of characters other than ASCII white space.  A run has at
    least ``least_words`` words (six or more) and ``least_periods`` (three or more) times
    its smallest period.  A null or blank text has no runs and becomes an empty one.
    Rows are judged one by one, so repeated and null ids are kept.  Other columns are
    ignored.
    """
    if least_words < 6 or least_periods < 3:
        raise ValueError("runs must have at least six words and three periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            for i in range(0, batch.num_rows, 256):  # a few rows at a time, as texts can be long
                part = batch.slice(i, 256)
                found = [collapse(text.as_py(), least_words, least_periods) for text in part.column("text")]
                runs = [[dict(zip(("start", "length", "period"), r)) for r in runs.tolist()] for runs, _ in found]
                texts = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(runs, pa.list_(of)), texts], ["doc_id", "runs", "text"])

    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    id_type = plain.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(run, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """For each row of :func:`collapse_runs` the number of runs, the one with most periods, and digests of runs and text.

    Of runs with equally many periods the first counts, then the one with the smallest
    period.  ``exponent_milli`` is a thousand times the number of its periods, rounded down.
    """
    best = F.reduce(
        "runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda b, r: F.when(b.isNull() | (r["length"].cast("decimal(20,0)") * b["period"] > b["length"].cast("decimal(20,0)") * r["period"]), r).otherwise(b),
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
