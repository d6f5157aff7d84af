"""URL filters: allow and block entries in a trie over reversed host labels and path segments.

Each page's host is walked from its last label inwards (``com``, ``example``,
``www``), and from every host on the way the path's segments are walked on, so a
lookup costs as much as the URL is long, however many entries there are.  The longest
entry that fits decides.

The trie is broadcast.  Entries beyond :data:`TRIE_ENTRIES` are spread over several
tries of at most that size, which judge the pages one after another.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.llm.storage import stored

#: Entries in one broadcast trie: some 200 bytes each, so at most about 200 MB.
TRIE_ENTRIES = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PATH = "/"  # leads from a host to its paths; no host label holds it


class UrlTrie:
    """Entries ``(host, path, action)``; nodes are numbers, so the trie stays flat when it is sent to executors."""

    def __init__(self, entries: Iterable[tuple[str, str, str]]):
        self.edges: dict[tuple[int, str], int] = {}
        #: Node -> beginnings of the next path segment -> (length, host length, action, entry).
        self.ends: dict[int, dict[str, tuple[int, int, str, str]]] = {}
        self.lengths: dict[int, set[int]] = {}  # of those beginnings
        for host, path, action in entries:
            *whole, last = path.split("/")
            node = 0
            for step in (*reversed(host.split(".")), _PATH, *whole):
                node = self.edges.setdefault((node, step), len(self.edges) + 1)
            entry = (len(host) + len(path), len(host), action, host + path)
            here = self.ends.setdefault(node, {})
            here[last] = max(here.get(last, entry), entry)
            self.lengths.setdefault(node, set()).add(len(last))

    def longest(self, host: str, path: str) -> tuple[int, int, str, str] | None:
        """The longest entry for ``host`` or a domain above it whose path begins ``path``; of equals the longer host, then block."""
        best, node, segments = None, 0, path.split("/")
        for label in reversed(host.split(".")):
            node = self.edges.get((node, label))
            if node is None:
                break
            at = self.edges.get((node, _PATH))
            for segment in segments:
                if at is None:
                    break
                for length in self.lengths.get(at, ()):
                    entry = self.ends[at].get(segment[:length])
                    if entry is not None and (best is None or entry > best):
                        best = entry
                at = self.edges.get((at, segment))
        return best


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return _part(url, 2)


def _part(url: str | Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def judge_urls(pages: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", *, default: str = "allow", trie_entries: int = TRIE_ENTRIES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``entries`` has ``host, path, action``, the action being ``allow`` or ``block``.  An
    entry fits its host and all subdomains where the page's path begins with the
    entry's; the longest (host and path together) wins, among equals the longer host,
    then ``block``.  ``rule`` is the winning entry's host and path; without one it is null
    and the verdict is ``default``, as for null URLs and URLs without ``://``.

    A null path in an entry is an empty one; an entry without a host or action is
    ignored, and repeated ones change nothing.  Pages are judged row by row, so repeated
    and null ids are kept.  Other columns are ignored.
    """
    found = pages.select(F.col(id_col).alias("page_id"), url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    usable = entries.where("host is not null and action is not null").select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "action").distinct()
    parts = -(-usable.count() // trie_entries) or 1
    found = found.withColumn("best", F.lit(None).cast("struct<n:int, host:int, action:string, rule:string>"))
    if parts > 1:
        usable = stored(usable.withColumn("part", F.pmod(F.xxhash64("host", "path"), F.lit(parts))), "url-entries")
    for part in range(parts):
        own = usable.where(F.col("part") == part).drop("part") if parts > 1 else usable
        found = found.withColumn("best", F.greatest("best", _longest(pages, own)("host", "path")))
        if part < parts - 1:
            found = stored(found, "judged-urls")  # lets go of this trie before the next is sent
    return found.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict"))


def _longest(pages: DataFrame, entries: DataFrame):
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(tuple(r) for r in entries.toLocalIterator()))

    @F.pandas_udf("n int, host int, action string, rule string")
    def longest(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        none = (None, None, None, None)
        return pd.DataFrame([trie.value.longest(h, p) or none for h, p in zip(host, path)], columns=["n", "host", "action", "rule"]).astype({"n": "Int32", "host": "Int32"})

    return longest
