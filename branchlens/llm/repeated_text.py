"""Removal of byte strings that an earlier document already holds, by prefix-free parsing.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Sorting every suffix of a corpus would find these, at
many times the corpus's size.  Parsing first makes the work follow the new text:

1. A rolling hash over short runs of bytes picks triggers: in every string of
   ``length`` bytes the run with the smallest hash.  Equal strings have equal
   triggers, wherever they stand.  Strings that share a trigger form a phrase, and
   neighbouring phrases overlap by ``length - 1`` bytes, so every string lies in
   exactly one phrase.
2. Equal phrases are found by fingerprint, with the smallest document that has
   each.  In all other documents the whole phrase is covered.
3. What is left is the dictionary: phrases where they first occur.  Only those
   that share a trigger with another phrase can hold a repeated string.  Their
   suffixes are sorted by the fingerprint of their first ``length`` bytes, which
   puts equal strings of different phrases side by side.
4. Both results are mapped back through the parse to bytes of the documents.

Documents are handled in blocks of a few MB.  Fingerprints travel as packed arrays,
one for each block and range of fingerprints; every range is sorted in a task of
its own, and only flags travel back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.shingles import mix
from branchlens.llm.storage import stored

TRIGGER = 24
COVERED, OPEN = 1, 2
_CODES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 1 << 21
_CHUNK = 1 << 23
_SENT = {"range": pa.int32(), "block": pa.int64(), "ids": pa.binary(), "sizes": pa.binary(), "groups": pa.binary(), "prints": pa.binary()}
_SENT_SCHEMA = "range int, block long, ids binary, sizes binary, groups binary, prints binary"


def _rolling(codes: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every run of ``width`` values, joined from runs whose widths are powers of two."""
    n = len(codes) - width + 1
    out, done, part, size, factor = None, 0, codes, 1, _BASE
    while True:
        if width & size:
            piece = part[done : done + n]
            out = piece if out is None else out * factor + piece
            done += size
        if 2 * size > width:
            return out
        part = part[:-size] * factor + part[size:]
        factor, size = np.uint64(int(factor) ** 2 & 0xFFFFFFFFFFFFFFFF), 2 * size


def _place_of_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values the place of the smallest by its upper 40 bits, the first of equal ones."""
    found = []
    for k in range(0, len(values) - width + 1, _CHUNK):
        part = values[k : k + _CHUNK + width - 1]
        low = (part & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(part), dtype=np.uint64)  # the minimum carries its place along
        size = 1
        while 2 * size <= width:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        n = len(part) - width + 1
        found.append((np.minimum(low[:n], low[width - size : width - size + n]) & np.uint64(0xFFFFFF)).astype(np.int64) + k)
    return np.concatenate(found)


class Parse:
    """The phrases of a block of documents that lie end to end in ``text``.

    ``valid`` marks the places where a string of ``length`` bytes starts that lies within
    one document, ``strings`` has their fingerprints.  ``starts`` has the first string
    of each phrase, ``triggers`` and ``prints`` the fingerprints of trigger and phrase.
    """

    def __init__(self, text: bytes, ends: np.ndarray, known: np.ndarray, length: int):
        n = max(0, len(text) - length + 1)
        self.valid = np.ones(n, dtype=bool)
        for begin, end, has_id in zip([0, *ends[:-1].tolist()], ends.tolist(), known.tolist()):
            self.valid[begin if not has_id else max(begin, end - length + 1) : end] = False
        if not self.valid.any():
            self.starts = np.empty(0, dtype=np.int64)
            self.strings = self.triggers = self.prints = np.empty(0, dtype=np.uint64)
            return
        codes = _CODES[np.frombuffer(text, dtype=np.uint8)]
        runs = mix(_rolling(codes, TRIGGER))
        at = _place_of_smallest(runs, length - TRIGGER + 1)
        self.strings = mix(_rolling(codes, length))
        new = self.valid.copy()
        new[1:] &= (at[1:] != at[:-1]) | ~self.valid[:-1]
        self.starts = np.flatnonzero(new)
        # Equal phrases hold equal strings at equal distances from the trigger.
        terms = mix(self.strings + (at - np.arange(n)).astype(np.uint64))
        terms[~self.valid] = 0
        self.prints = mix(np.add.reduceat(terms, self.starts))
        self.triggers = runs[at[self.starts]]

    def strings_in(self, phrases: np.ndarray) -> np.ndarray:
        """Marks the strings of the phrases for which ``phrases`` holds."""
        out = np.zeros(len(self.valid), dtype=bool)
        if len(self.starts):
            out[self.starts[0] :] = np.repeat(phrases, np.diff(np.append(self.starts, len(out))))
        return out & self.valid


def _ranges_of(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` by range, and where each range begins in it."""
    part = ((keys >> np.uint64(40)) * np.uint64(ranges) >> np.uint64(24)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(ranges + 1))


def _send(block: int, ids: np.ndarray, owner: np.ndarray, route: np.ndarray, groups: np.ndarray | None, prints: np.ndarray, ranges: int) -> pa.RecordBatch:
    """One row for each range of ``route`` with the fingerprints of a block that fall into it."""
    order, cuts = _ranges_of(route, ranges)
    rows = []
    for r in np.flatnonzero(np.diff(cuts)).tolist():
        here = order[cuts[r] : cuts[r + 1]]
        docs, sizes = np.unique(owner[here], return_counts=True)
        rows.append((r, block, ids[docs].tobytes(), sizes.astype(np.int32).tobytes(), b"" if groups is None else groups[here].tobytes(), prints[here].tobytes()))
    columns = zip(*rows) if rows else [()] * len(_SENT)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SENT.values())], list(_SENT))


def _received(keys: np.ndarray, answers: list[dict] | None, ranges: int) -> np.ndarray:
    """The flags of ``keys`` from the answers of the ranges they were sent to."""
    flags = np.zeros(len(keys), dtype=np.uint8)
    if answers and len(keys):
        order, cuts = _ranges_of(keys, ranges)
        for a in answers:
            flags[order[cuts[a["range"]] : cuts[a["range"] + 1]]] = np.frombuffer(a["flags"], dtype=np.uint8)
    return flags


def _seen_before(prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Marks the fingerprints that a smaller document has too."""
    order = np.lexsort((docs, prints))
    p, d = prints[order], docs[order]
    first = np.flatnonzero(np.concatenate(([True], p[1:] != p[:-1])))
    out = np.empty(len(p), dtype=bool)
    out[order] = d > np.repeat(d[first], np.diff(np.append(first, len(p))))
    return out


def _judge_phrases(groups: np.ndarray, prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """COVERED for phrases of a smaller document; OPEN for others whose trigger is also in another phrase of another document."""
    flags = _seen_before(prints, docs).astype(np.uint8) * np.uint8(COVERED)
    order = np.argsort(groups, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], groups[order][1:] != groups[order][:-1])))
    differs = np.zeros(len(order), dtype=bool)
    for values in (prints[order], docs[order]):
        spread = np.maximum.reduceat(values, first) != np.minimum.reduceat(values, first)
        differs = spread if values.dtype == np.uint64 else differs & spread
    shared = np.empty(len(order), dtype=bool)
    shared[order] = np.repeat(differs, np.diff(np.append(first, len(order))))
    flags[shared & (flags == 0)] = OPEN
    return flags


def _judge_strings(groups: np.ndarray, prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
    return _seen_before(prints, docs).astype(np.uint8) * np.uint8(COVERED)


def _answers(sent: DataFrame, judge: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``block, answers``: the flags of each range in which a block has any."""

    def run(table: pa.Table) -> pa.Table:
        def joined(column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=kind)

        prints = joined("prints", np.uint64)
        flags = judge(joined("groups", np.uint32), prints, np.repeat(joined("ids", np.int64), joined("sizes", np.int32)))
        cuts = np.cumsum([0, *(len(p.as_buffer()) // 8 for p in table.column("prints"))])
        parts = [flags[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        hit = [i for i, f in enumerate(parts) if f.any()]
        return pa.table({"block": table.column("block").take(pa.array(hit, pa.int64())), "range": table.column("range").take(pa.array(hit, pa.int64())), "flags": pa.array([parts[i].tobytes() for i in hit], pa.binary())})

    found = sent.groupBy("range").applyInArrow(run, "block long, range int, flags binary")
    return stored(found.groupBy("block").agg(F.collect_list(F.struct("range", "flags")).alias("answers")), "flags")


def _blocks(docs: DataFrame) -> DataFrame:
    """``block, ids, known, ends, text``: documents end to end, the text compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            known = np.array([i is not None for i in ids])
            columns = [np.array([i or 0 for i in ids], dtype=np.int64), known, np.cumsum([len(t) for t in texts], dtype=np.int64)]
            row = [number, *(c.tobytes() for c in columns), zstandard.compress(b"".join(texts), 3)]
            return pa.RecordBatch.from_arrays([pa.array([v], pa.int64() if k == 0 else pa.binary()) for k, v in enumerate(row)], ["block", "ids", "known", "ends", "text"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= _BLOCK_BYTES:
                    yield block()
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield block()

    return stored(docs.mapInArrow(run, "block long, ids binary, known binary, ends binary, text binary"), "blocks")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = 50, keep_bytes: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    Texts count as UTF-8 bytes, null as empty.  ``n_spans`` counts the maximal runs of
    removed bytes; ``kept_sha256`` is the digest of the bytes that stay, which
    ``keep_bytes`` adds as column ``kept``.  Strings are judged on the input, not on
    what is left of it, so the smallest document keeps each string.  Rows without an id keep all their
    bytes and take none from others; rows with equal ids take none from each other.
    Other columns are ignored.  A task needs about 80 bytes of memory for each byte
    of the longest text.
    """
    if length <= TRIGGER:
        raise ValueError(f"length must be over {TRIGGER}")
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _blocks(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, bytes, Parse]]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                ids, ends = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "ends"))
                text = zstandard.decompress(row["text"])
                yield row, ids, ends, text, Parse(text, ends, np.frombuffer(row["known"], dtype=bool), length)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, ends, _, p in parsed(batches):
            owner = np.searchsorted(ends, p.starts, side="right")
            yield _send(row["block"], ids, owner, p.triggers, p.triggers.astype(np.uint32), p.prints, ranges)

    def open_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, ends, _, p in parsed(batches):
            at = np.flatnonzero(p.strings_in(_received(p.triggers, row["phrases"], ranges) == OPEN))
            strings = p.strings[at]
            yield _send(row["block"], ids, np.searchsorted(ends, at, side="right"), strings, None, strings, ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, ends, text, p in parsed(batches):
            flags = _received(p.triggers, row["phrases"], ranges)
            covered = p.strings_in(flags == COVERED)
            at = np.flatnonzero(p.strings_in(flags == OPEN))
            covered[at[_received(p.strings[at], row["strings"], ranges) == COVERED]] = True
            edges = np.zeros(len(text) + 1, dtype=np.int32)
            edges[: len(covered)] += covered
            edges[length : length + len(covered)] -= covered
            gone = np.cumsum(edges[:-1]) > 0
            data, known, out = np.frombuffer(text, dtype=np.uint8), np.frombuffer(row["known"], dtype=bool), []
            for doc_id, has_id, begin, end in zip(ids.tolist(), known.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                mask = gone[begin:end]
                removed = int(mask.sum())
                kept = data[begin:end][~mask].tobytes() if removed else text[begin:end]
                spans = int(mask[0]) + int((mask[1:] & ~mask[:-1]).sum()) if removed else 0
                out.append((doc_id if has_id else None, end - begin, removed, spans, hashlib.sha256(kept).hexdigest(), kept if keep_bytes else None))
            kinds = [*[pa.int64()] * 4, pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    found = _answers(blocks.mapInArrow(phrases, _SENT_SCHEMA), _judge_phrases).withColumnRenamed("answers", "phrases")
    candidates = blocks.join(found, "block")
    again = _answers(candidates.mapInArrow(open_strings, _SENT_SCHEMA), _judge_strings).withColumnRenamed("answers", "strings")
    result = blocks.join(found.join(again, "block", "left"), "block", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return result if keep_bytes else result.drop("kept")
