"""Benchmark items inside training documents, by MinHash containment search.

A short test item inside a long document hardly changes the document's MinHash
signature, so signatures of whole documents can't find it.  Only the item is
reduced: for each of several hash functions its shingle with the smallest value is
looked up among all shingles of the documents.  The share of these found estimates
how much of the item a document contains, whatever the document's length.

Items are partitioned by size.  Each size class has its own number of hash
functions and fewest hits, set so that an item contained to the threshold is missed
with at most a chosen probability.  Candidates are then verified: their documents
are read again and the shared shingles counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.llm.storage import stored

#: Hash functions for items from so many shingles on.
HASHES_BY_SIZE = ((0, 10), (32, 16), (128, 32))
#: Code points of scripts that put no blanks between words: Thai, Lao, Myanmar, Khmer, Japanese and Chinese.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def fewest_hits(hashes: int, threshold: float, miss: float) -> int:
    """The largest m with P(Binomial(hashes, threshold) < m) <= miss, 1 at least."""
    below, m = 0.0, 0
    while m < hashes:
        below += math.comb(hashes, m) * threshold**m * (1 - threshold) ** (hashes - m)
        if below > miss:
            break
        m += 1
    return max(1, m)


def _over_words(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the text's word hashes, letters in lower case; a letter of a script without blanks is a word."""
    words = F.regexp_extract_all(F.lower(text), F.lit(rf"[\p{{L}}\p{{N}}&&[^{UNSPACED}]]+|[\p{{L}}\p{{N}}&&[{UNSPACED}]]"), F.lit(0))
    # The outer array has one element: its lambda binds the word hashes, which are then computed once for each text.
    return F.get(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), use), F.lit(0))


def _runs(hashes: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words; null for fewer words."""
    places = F.sequence(F.lit(0), F.size(hashes) - words)
    return F.when(F.size(hashes) >= words, F.transform(places, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(words)])))


def word_shingles(text: Column, lengths: list[int]) -> Column:
    """Hashes of the runs of as many words as each of ``lengths`` says."""
    none = F.array().cast("array<bigint>")
    return _over_words(text, lambda h: F.concat(*[F.coalesce(_runs(h, n), none) for n in lengths]))


def item_shingles(text: Column, words: int) -> Column:
    """Hashes of the runs of ``words`` words, or of the whole text if it has fewer; null without words."""
    return _over_words(text, lambda h: F.coalesce(*[_runs(h, n) for n in range(words, 0, -1)]))


def find_contained(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
    item_id_col: str = "item_id", item_text_col: str = "text", words: int = 5, threshold: float = 0.8, miss: float = 1e-5,
) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles, containment``: each document with each item it contains.

    ``containment`` is the share of the item's distinct word shingles that the document
    has, ``threshold`` or more.  An item with fewer than ``words`` words is one shingle
    and found wherever its words follow each other, so leave out of ``items`` what is an
    ordinary phrase.  In scripts without blanks every letter is a word.  Null texts and
    texts without words match nothing; rows without an id are not searched.  Repeated
    rows count once.  Other columns are ignored.
    """
    text = F.col(item_text_col)
    length = _over_words(text, lambda h: F.least(F.size(h), F.lit(words)))
    tests = items.select(F.col(item_id_col).alias("item_id"), length.alias("length"), F.explode(item_shingles(text, words)).alias("shingle"))
    tests = stored(tests.where("item_id is not null").distinct(), "items")
    # Documents are cut into runs of the lengths that items have: ``words`` values at most, and mostly one.
    lengths = sorted(r.length for r in tests.select("length").distinct().collect()) or [words]
    sizes = tests.groupBy("item_id").agg(F.count("*").alias("n_shingles"))

    most = HASHES_BY_SIZE[-1][1]
    lows = [F.min(F.struct(F.xxhash64("shingle", F.lit(k)), "shingle"))["shingle"].alias(f"s{k}") for k in range(most)]
    hashes, hits = F.lit(0), F.lit(1)
    for size, n in HASHES_BY_SIZE:
        hashes = F.when(F.col("n_shingles") >= size, n).otherwise(hashes)
        hits = F.when(F.col("n_shingles") >= size, fewest_hits(n, threshold, miss)).otherwise(hits)
    signed = tests.groupBy("item_id").agg(F.count("*").alias("n_shingles"), *lows)
    signatures = signed.select("item_id", hits.alias("hits"), F.posexplode(F.slice(F.array(*[f"s{k}" for k in range(most)]), F.lit(1), hashes)).alias("k", "shingle"))
    bits = F.bit_or(F.expr("shiftleft(1L, k)"))
    signatures = stored(signatures.groupBy("shingle", "item_id", "hits").agg(bits.alias("bits")), "signatures")

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
    found = texts.select("doc_id", F.explode(word_shingles(F.col("text"), lengths)).alias("shingle")).join(signatures, "shingle")
    candidates = found.groupBy("doc_id", "item_id", "hits").agg(F.bit_or("bits").alias("bits")).where("bit_count(bits) >= hits")
    candidates = stored(candidates.select("doc_id", "item_id"), "candidates")

    again = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    shared = again.select("doc_id", F.explode(word_shingles(F.col("text"), lengths)).alias("shingle")).join(tests.select("item_id", "shingle"), "shingle").distinct()
    counted = shared.join(candidates, ["doc_id", "item_id"], "left_semi").groupBy("doc_id", "item_id").agg(F.count("*").alias("n_shared"))
    exact = counted.join(sizes, "item_id").withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    return exact.where(F.col("containment") >= threshold).select("doc_id", "item_id", "n_shared", "n_shingles", "containment")
