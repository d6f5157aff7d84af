"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a linear classifier on
character n-grams predicts from a whole text whether the bit is set.  A text gets
the language whose codeword is nearest to the predicted bits, where each bit
counts by how well its classifier does on the training texts of that language.
A text whose two nearest codewords are about equally far is flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
FEATURES = 1 << 13
_PIECE = 1 << 20
#: A feature other than zero, as sent to the driver: its distance from the end, then its value.  So encoded vectors sort as the plain ones do.
_ENTRY = np.dtype([("left", ">u2"), ("value", "<f4")])
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _letters


def features(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of hashed 1- to 3-grams over lower-case letters and word borders; None without letters."""
    counts = np.zeros(FEATURES, dtype=np.float64)
    letters = _is_letter()
    for at in range(0, len(text or ""), _PIECE):
        codes = np.frombuffer(text[at : at + _PIECE].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        inside = letters[codes]
        if not inside.any():
            continue
        codes = np.where(inside, codes, np.uint32(32))
        keep = inside.copy()
        keep[1:] |= inside[:-1]  # one border after each word
        codes = np.concatenate(([np.uint32(32)], codes[keep], [np.uint32(32)])).astype(np.uint32)
        gram = np.zeros(len(codes), dtype=np.uint32)
        for n in range(min(3, len(codes))):
            gram = gram[: len(codes) - n] + (codes[n:] + np.uint32(n)) * _FACTORS[n]
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed >> np.uint32(19), minlength=FEATURES)
    total = counts.sum()
    return np.sqrt(counts / total) if total else None


def _packed(vector: np.ndarray) -> bytes:
    """The entries of ``vector`` other than zero, a small part of them for most texts."""
    vector = vector.astype(np.float32)
    at = np.flatnonzero(vector)
    entries = np.empty(len(at), dtype=_ENTRY)
    entries["left"], entries["value"] = FEATURES - at, vector[at]
    return entries.tobytes()


def _unpacked(vectors: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` 32-bit numbers for each packed vector."""
    x = np.zeros((len(vectors), FEATURES), dtype=np.float32)
    for row, packed in zip(x, vectors):
        entries = np.frombuffer(packed, dtype=_ENTRY)
        row[FEATURES - entries["left"].astype(np.int64)] = entries["value"]
    return x


def codewords(classes: int) -> np.ndarray:
    """A row of -1 and 1 for each class; every column splits the classes differently.

    Up to seven classes get all splits.  More classes get the best of many seeded
    random codes by smallest distance between two rows.
    """
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 7:
        columns = [(1, *rest) for rest in itertools.product((1, -1), repeat=classes - 1) if -1 in rest]
        return np.array(columns, dtype=float).T
    length = int(10 * np.log2(classes))
    rng = np.random.default_rng(0)
    codes = (rng.choice((-1.0, 1.0), size=(classes, length)) for _ in range(200))

    def distance(code: np.ndarray) -> float:
        alike = code @ code.T
        np.fill_diagonal(alike, -length)
        return -alike.max() + (np.abs(code.sum(axis=0)) < classes).all()

    return max(codes, key=distance)


@dataclass
class LanguageModel:
    """Bit classifiers (one column of ``weights`` each), codewords, and how far each bit is trusted for each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, bits: np.ndarray) -> tuple[int, float, bool]:
        """Nearest language, a score from 0 to 1, and whether the runner-up is about as near."""
        loss = (self.trust * np.exp(-self.codes * np.clip(bits, -2, 2))).sum(axis=1)
        near = np.exp(-4 * (loss - loss.min()))
        order = np.argsort(loss, kind="stable")
        close = len(loss) > 1 and loss[order[1]] - loss[order[0]] < 0.1
        return int(order[0]), float(near[order[0]] / near.sum()), bool(close)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", *, per_language: int = 400, seed: int = 7) -> LanguageModel:
    """Fit the bit classifiers on about ``per_language`` distinct texts of each language.

    The texts are drawn by a seeded hash of their content, and copies count once.  Each is reduced to a vector of
    fixed size in Spark, so the driver gets at most that many bounded vectors per
    language, without their zeros.  Rows with a null text, no letters or a null language teach nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    rows = rows.withColumn("content", F.xxhash64("text", F.lit(seed)))
    sizes = {r.lang: r.n for r in rows.select("lang", "content").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    place = F.pmod("content", F.lit(1_000_000))
    drawn = F.lit(False)
    for lang, n in sizes.items():
        drawn = drawn | ((F.col("lang") == lang) & (place < min(1_000_000, 1_000_000 * per_language // n + 1)))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, _packed(v)) for lang, v in zip(batch.column("lang").to_pylist(), (features(t.as_py()) for t in batch.column("text"))) if v is not None]
            langs, values = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(values, pa.binary())], ["lang", "v"])

    texts = rows.where(drawn).dropDuplicates(["lang", "content"]).select("text", "lang")
    sample = sorted((r.lang, bytes(r.v)) for r in texts.mapInArrow(vectors, "lang string, v binary").toLocalIterator())
    languages = sorted({lang for lang, _ in sample})
    codes = codewords(len(languages))
    if not sample:
        return LanguageModel([], codes, np.zeros((FEATURES, 1)), codes)
    x = _unpacked([v for _, v in sample])
    own = np.array([languages.index(lang) for lang, _ in sample])
    del sample
    y = codes[own]
    # Each bit is a regularised least-squares classifier; languages weigh the same whatever their share of the sample.
    weight = np.sqrt(1 / np.bincount(own)[own])[:, None].astype(np.float32)
    alike = (x @ x.T) * (weight * weight.T)
    alike[np.diag_indices_from(alike)] += np.float32(1e-4)
    weights = x.T @ (weight * np.linalg.solve(alike, y.astype(np.float32) * weight))
    right = (np.sign(x @ weights) == y).astype(float)
    trust = np.stack([right[own == k].mean(axis=0) for k in range(len(languages))])
    return LanguageModel(languages, codes, weights, trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, model: LanguageModel, text: str | Column = "text", *, into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang``, ``score`` and ``ambiguous``.

    A text that is null or has no letter gets ``und``, score 0 and is not ambiguous.
    Columns of ``docs`` pass through; one already named ``into`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = sent.value
        for texts in batches:
            found = []
            for t in texts:
                v = features(t) if known.languages else None
                if v is None:
                    found.append((UNDETERMINED, 0.0, False))
                else:
                    best, score, close = known.decode(v @ known.weights)
                    found.append((known.languages[best], score, close))
            yield pd.DataFrame(found, columns=["lang", "score", "ambiguous"])

    # Spark repeats a deterministic function for every filter on its result.
    return docs.withColumn(into, predict.asNondeterministic()(F.col(text) if isinstance(text, str) else text))
