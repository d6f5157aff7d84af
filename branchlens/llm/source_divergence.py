"""How the vocabulary of each source differs from that of its language's other sources.

Term shares are compared by a chi-square divergence in whole numbers, so results don't
depend on the order of summation.  Comparing all pairs of sources over all terms is a
cube, cut into cells of (block of sources, block of sources, block of terms):

1. Texts are reduced to term counts, added up within each task before they are shuffled.
2. Each slice of counts (a block of sources, a block of terms) is sent to every cell that
   compares it, once for each other block of sources.
3. A cell fills two small matrices and sums the divergence of every pair of its sources
   over its terms.  These partial sums are added up along the term axis.

A cell holds at most ``2 * SOURCE_BLOCK * TERM_BLOCK`` counts, whatever the size of a source.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.storage import stored

SCALE = 1_000_000_000
SOURCE_BLOCK = 32
TERM_BLOCK = 16_384
#: Distinct terms that a task gathers before it passes their counts on.
HELD_TERMS = 500_000
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents, still to be added up; a source without terms has a null term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: defaultdict(lambda: [0, 0]))
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in found.items():
                size = len(terms)
                both = np.array(list(terms.values()), dtype=np.int64).reshape(size, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(both[:, 0]), pa.array(both[:, 1])],
                    ["lang", "source", "term", "n", "docs"],
                )
            found.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
                terms = found[lang, source]
                before = len(terms)
                terms[None]  # the source is known even if it has no terms
                for term, n in Counter(_TERM.findall(text.as_py().lower())).items():  # bytes: only A-Z change
                    both = terms[term]
                    both[0] += n
                    both[1] += 1
                held += len(terms) - before
                if held > HELD_TERMS:
                    yield from rows()
                    held = 0
        yield from rows()

    blank = {c: F.coalesce(F.col(c), F.lit("")) for c in ("lang", "source", "text")}
    plain = docs.select(blank["lang"].alias("lang"), blank["source"].alias("source"), blank["text"].cast("binary").alias("text"))
    return plain.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _share(n: Column | str, total: Column | str, vocabulary: Column | str) -> Column:
    """A term's smoothed share of all kept terms, in whole billionths and at least 1."""
    n, total, vocabulary = (F.col(c) if isinstance(c, str) else c for c in (n, total, vocabulary))
    return _div((n + 1).cast("decimal(20,0)") * SCALE, total + vocabulary) + 1


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def source_divergence(docs: DataFrame, *, least_docs: int = 3, top_terms: int = 200, source_block: int = SOURCE_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair``: the divergence of the source from each other source of its language.
    Part ``term``: the ``top_terms`` terms that add most to its divergence from the whole
    language among those it uses more often.  Ranks run by falling value, then by item.

    Terms are runs of letters with A-Z in lower case; any character beyond ASCII counts
    as a letter.  A language keeps the terms of at least ``least_docs`` of its documents.
    Null texts, languages and sources are empty ones.  A source without terms is compared
    too; a language without kept terms has divergences of 0.  Every row is a document
    of its own, repeated rows included.  Other columns of ``docs`` are ignored.
    """
    counts = stored(term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    by_lang = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    kept = stored(by_lang.select("lang", "term", "lang_n"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    used = stored(counts.where("term is not null").select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "used-terms")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        counts.where("term is null").select("lang", "source")
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "vocabulary", "lang_total"])
    )
    numbered = Window.partitionBy("lang").orderBy("source")  # a language's sources are far fewer than its documents
    sources = stored(sources.withColumn("number", F.row_number().over(numbered) - 1), "sources")

    p, q = _share("n", "total", "vocabulary"), _share("lang_n", "lang_total", "vocabulary")
    terms = used.join(sources, ["lang", "source"]).withColumn("p", p).withColumn("q", q).where("p > q")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _div((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value"))
    pairs = _pairs(used, kept, sources, source_block, term_block)
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return (
        terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
        .union(pairs.withColumn("rank", F.row_number().over(ranked)))
    )


def _pairs(used: DataFrame, kept: DataFrame, sources: DataFrame, source_block: int, term_block: int) -> DataFrame:
    """The divergence of each ordered pair of sources of one language, from the cells of the cube."""
    vocabulary = sources.groupBy("lang").agg(F.first("vocabulary").alias("vocabulary"), F.count("*").alias("sources"))
    # Blocks are chosen by hash and sized for half a block on average, which keeps them all below the full size.
    slabs = F.ceil(F.col("vocabulary") * 2 / term_block).cast("int")
    placed = kept.select("lang", "term").join(vocabulary, "lang").withColumn("slab", F.pmod(F.xxhash64("term"), slabs).cast("int"))
    within = Window.partitionBy("lang", "slab").orderBy("term")
    placed = stored(placed.select("lang", "term", "slab", (F.row_number().over(within) - 1).alias("place")), "placed-terms")
    widths = placed.groupBy("lang", "slab").agg(F.count("*").cast("int").alias("width"))

    # For each source and slab one row with the share of terms the source lacks, then a row for each term it has.
    lacking = sources.join(widths, "lang").select("lang", "slab", "number", "width", F.lit(None).cast("int").alias("place"), _share(F.lit(0), "total", "vocabulary").alias("share"))
    counted = used.join(sources.select("lang", "source", "number", "total", "vocabulary"), ["lang", "source"]).join(placed, ["lang", "term"])
    having = counted.select("lang", "slab", "number", F.lit(None).cast("int").alias("width"), "place", _share("n", "total", "vocabulary").alias("share"))
    blocks = vocabulary.select("lang", F.ceil(F.col("sources") / source_block).cast("int").alias("blocks"))
    cells = lacking.union(having).join(blocks, "lang").withColumn("own", F.floor(F.col("number") / source_block).cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("blocks", "other")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        lacking, having = cell[cell["place"].isna()].sort_values("number"), cell[cell["place"].notna()]
        numbers, block = lacking["number"].to_numpy(), lacking["own"].to_numpy()
        shares = np.repeat(lacking["share"].to_numpy()[:, None], int(lacking["width"].iloc[0]), axis=1)
        shares[np.searchsorted(numbers, having["number"].to_numpy()), having["place"].to_numpy(dtype=np.int64)] = having["share"].to_numpy()
        out = []
        for i, p in enumerate(shares):
            # A cell of two blocks compares across them; pairs within a block have a cell of their own.
            q_of = np.flatnonzero(block != block[i] if block[0] != block[-1] else numbers != numbers[i])
            q = shares[q_of]
            out.append(pd.DataFrame({"number": numbers[i], "other": numbers[q_of], "value": ((p - q) ** 2 // q).sum(axis=1)}))
        return pd.concat(out).assign(lang=cell["lang"].iloc[0])[["lang", "number", "other", "value"]]

    partial = cells.groupBy("lang", "low", "high", "slab").applyInPandas(compare, "lang string, number int, other int, value long")
    sums = partial.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "source", "number")
    pairs = names.join(names.withColumnsRenamed({"source": "item", "number": "other"}), "lang").where("number <> other")
    return pairs.join(sums, ["lang", "number", "other"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
