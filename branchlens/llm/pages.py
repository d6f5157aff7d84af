"""Main text of web pages, from the container that a host's pages agree on.

Pages of one host share a template.  On every page the smallest container that
holds all text outside links and boilerplate gets a vote for its path of tags and
classes, with digits in names generalised.  Votes are summed per host in Spark, and
each page is read again from the part that has its host's most voted path.  Headings,
leads and further sections around that path belong to the article; only a separate
block at the top of the page, where the host's other pages have no text, does not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.storage import stored

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_CONTAINERS = frozenset("html body main article section div td center".split())
#: Elements that never belong to an article's text.
_OUTSIDE = frozenset("head nav header footer aside button select dialog menu iframe object audio video canvas".split())
#: First or last words of a class, id or role that mark menus, notices, adverts, comments and the like.
_OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentform commentlist comments complementary consent contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted promotion related "
    "replies responses search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that only say what kind of part an element is.  Inside an article a name marks boilerplate if it has no others: ``share-buttons``, not ``share-price-table``.
_PART_WORDS = frozenset(
    "area article articles bar block body book bottom box button buttons by container content count entry feed field form global group header heading icon icons inline "
    "inner input item items left letter letters link links list main media message more new news outer page panel post posts primary reader reading right "
    "secondary section site slot social stories story text thread title to top unit up us user users wrap wrapper".split()
)
#: A name with one of these words says what an element has or how it looks, as in ``with-sidebar`` or ``comments-open``.
_STATES = frozenset("with without has have no not is show shows hide hides open opened closed enabled disabled".split())
_WORD = re.compile(r"[a-z]+")
#: Containers that are the page as a whole rather than a part of it.
_PAGE = frozenset(("", "html", "body"))
#: Parts of a page that hold its own content, whatever the host's other pages have there.
_CONTENT = frozenset(("article", "main", "section"))


@lru_cache(maxsize=4096)
def _marks(attributes: str) -> tuple[bool, bool, bool, bool, str]:
    """Whether an element is hidden, is named as boilerplate, also if it is inside an article, and by nothing but such words; and its classes for the path."""
    hidden = named = inside = entirely = False
    classes = ""
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value.strip() == "true"):
            hidden = True
        elif name in ("class", "id", "role"):
            for one in value.split():
                words = _WORD.findall(one.partition("--")[0])  # what follows two hyphens is a variant
                if one == "site-header" or (name == "id" and one == "header"):
                    named = inside = entirely = True
                elif words and _STATES.isdisjoint(words) and (words[0] in _OUTSIDE_WORDS or words[-1] in _OUTSIDE_WORDS):
                    named, entirely = True, entirely or _OUTSIDE_WORDS.issuperset(words)
                    inside = inside or (_OUTSIDE_WORDS | _PART_WORDS).issuperset(words)
            if name == "class":
                classes = "." + ".".join(sorted(re.sub(r"\d+", "#", value).split()))
    return hidden, named, inside, entirely, classes


def _left_out(marked: list[tuple[int, bool]], titled: set[int], letters: list[int]) -> list[bool]:
    """Which forms and elements named as boilerplate are that, rather than a wrapper of the article.

    ``marked`` has the enclosing such element of each and whether its name has no other
    words, ``titled`` those right around a title, ``main`` or ``article`` (for a form, also a paragraph), and ``letters``
    the text of each outside the others.  Number 0 is the page.  A wrapper holds a title
    and most of the text; without a title, all of it.
    """
    below, holds = list(letters), [k in titled for k in range(len(marked))]
    for k in range(len(marked) - 1, 0, -1):
        below[marked[k][0]] += below[k]
        holds[marked[k][0]] |= holds[k]
    out, kept = [False] * len(marked), letters[0]
    for k in range(1, len(marked)):
        around, entirely = marked[k]
        out[k] = out[around] or not (below[k] > kept if holds[k] else not kept and not entirely)
        kept += 0 if out[k] else letters[k]
    return out


def _parse(html: str) -> tuple[list[tuple[int, str, int]], list[tuple[str, int]]]:
    """Blocks ``(container, text, letters outside links)`` in page order, and containers ``(path, parent)``."""
    blocks: list[tuple[int, str, int]] = []
    containers: list[tuple[str, int]] = [("", -1)]
    # Open elements: tag, container it belongs to, whether it is outside the article, whether it is a link, element named as boilerplate around it.
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
    marked, titled, around, forms = [(0, False)], set(), [], set()
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1][1], text, max(0, len(text) - linked)))
            around.append(stack[-1][4])
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][2]:
            parts.append(text)
            if stack[-1][3]:
                linked += len(text)

    at = 0
    for m in _TAG.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        closing, tag, attributes = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            flush()
        elif tag == "br":
            add(" ")
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if stack[k][0] in _CONTAINERS and tag in _INLINE:
                    break  # a stray end of an inline element closes no container
            continue
        if tag in _VOID:
            continue
        if tag not in _INLINE:  # blocks end an open paragraph, items an open item
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == "p" or tag == stack[k][0] == "li":
                    del stack[k:]
                    break
                if stack[k][0] not in _INLINE:
                    break
        _, container, outside, link, mark = stack[-1]
        hidden, named, inside, entirely, classes = _marks(attributes) if attributes and not attributes.isspace() else (False, False, False, False, "")
        if named and not inside and any(e[0] == "article" for e in stack):
            named = False
        own_header = tag == "header" and any(e[0] in ("article", "main") for e in stack)
        outside = outside or (tag in _OUTSIDE and not own_header)
        outside = outside or (hidden and tag not in ("html", "body"))  # a script reveals such pages once loaded
        if named and tag in _INLINE:
            outside = True
        elif (named or tag == "form") and not outside and tag not in ("html", "body", "main", "article"):
            marked.append((mark, entirely or not named))
            mark = len(marked) - 1
            if not named:
                forms.add(mark)
        if not outside and not named and (tag in ("h1", "main", "article") or (tag == "p" and mark in forms)):
            titled.add(mark)
        if forms and tag in ("label", "legend") and any(e[0] == "form" for e in stack):
            outside = True  # these name the form's fields
        if tag in _CONTAINERS and not outside:
            containers.append((f"{containers[container][0]}/{tag}{classes}", container))
            container = len(containers) - 1
        if tag == "h1" or (tag == "a" and any(e[0] == "h1" for e in stack)):
            link = False  # a linked title is text of the page
        else:
            link = link or tag == "a"
        stack.append((tag, container, outside, link, mark))
    add(html[at:])
    flush()
    if len(marked) > 1:
        letters = [0] * len(marked)
        for k, (_, _, n) in zip(around, blocks):
            letters[k] += n
        out = _left_out(marked, titled, letters)
        blocks = [block for k, block in zip(around, blocks) if not out[k]]
    return blocks, containers


def _held(blocks: list, containers: list) -> list[int]:
    """Letters outside links below each container."""
    held = [0] * len(containers)
    for container, _, letters in blocks:
        held[container] += letters
    for k in range(len(containers) - 1, 0, -1):
        held[containers[k][1]] += held[k]
    return held


def _tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def container_path(html: str | None) -> str | None:
    """The path this page votes for; None for a page without text outside links."""
    blocks, containers = _parse(html or "")
    held = _held(blocks, containers)
    # Containers that hold everything lie in each other, so the last opened is the smallest.
    return containers[max(k for k, n in enumerate(held) if n == held[0])][0] if held[0] else None


def main_text(html: str | None, paths: list[str] | None = None) -> str:
    """The article's text, one line for each block, from the parts of the page that have the first of ``paths`` found in it.

    Without such a path all parts count.  A part is read from its smallest container
    with all its text outside links, or from the ``article`` around that.
    """
    blocks, containers = _parse(html or "")
    held = _held(blocks, containers)
    if not held[0]:
        return "\n".join(text for _, text, _ in blocks)
    tags = [_tag(path) for path, _ in containers]
    part = [0] * len(containers)  # the outermost container around each that is not the whole page
    for k in range(1, len(containers)):
        part[k] = part[containers[k][1]] or (0 if tags[k] in _PAGE else k)
    places = {path: k for k, (path, _) in enumerate(containers) if held[k]}
    path = next((p for p in paths or () if p in places), None)
    agreed = {part[k] for k, c in enumerate(containers) if c[0] == path}
    if path is None or 0 in agreed:
        agreed = set(part)
    smallest = {part[k]: k for k in range(len(containers)) if held[k] and held[k] == held[part[k]]}
    roots = set()
    for top, k in smallest.items():
        if top and (top in agreed or tags[top] in _CONTENT):
            around = [k]
            while around[-1] != top:
                around.append(containers[around[-1]][1])
            roots.add(next((c for c in reversed(around) if tags[c] == "article"), k))
    inside = [k in roots or not part[k] for k in range(len(containers))]
    for k in range(1, len(containers)):
        inside[k] = inside[k] or (part[k] > 0 and part[containers[k][1]] > 0 and inside[containers[k][1]])
    return "\n".join(text for container, text, letters in blocks if inside[container] and (letters or part[container]))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", *, paths_per_host: int = 5) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Scripts, styles, comments, menus, headers, footers, sidebars, forms, notices,
    adverts and reader comments are left out.  Character references are decoded,
    white space inside a block becomes one space, and blocks are joined by a line
    break.  A null or empty page has an empty text.  Pages without a host have no
    common path and are read by themselves.  Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.col(url_col), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    plain = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.nullif(host, F.lit("")).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = Counter((h, container_path(page.as_py())) for h, page in zip(batch.column("host").to_pylist(), batch.column("html")))
            votes = [(h, path, n) for (h, path), n in votes.items() if path is not None]
            hosts, paths, n = zip(*votes) if votes else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(n, pa.int64())], ["host", "path", "votes"])

    votes = plain.where("host is not null").select("host", "html").mapInArrow(vote, "host string, path string, votes long")
    totals = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))
    winners = stored(totals.groupBy("host").agg(F.slice(ranked, 1, paths_per_host)["path"].alias("paths")), "paths")

    @F.pandas_udf("string")
    def read(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, None if p is None else list(p)) for h, p in zip(html, paths)], dtype=object)

    found = plain.join(winners, "host", "left").select("page_id", "url", read("html", "paths").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
