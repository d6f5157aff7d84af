"""Documents as packed rows of token ids for training with a fixed context length.

Every row of the packed matrix holds ``width`` ids.  Documents longer than a row
are cut into full rows and a rest; the pieces are placed by best-fit decreasing:
the longest first, each into the fullest row that still takes it, found in a
segment tree over the rows' free space.  Nothing is dropped, and the pieces of a
document join to exactly its ids.

Each input partition is packed for itself in blocks of bounded size, so the work
needs no shuffle and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.tokenizing import shared_encoder

PACKED_SCHEMA = (
    "shard int, row int, n_tokens int, ids binary, cu_seqlens array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


def best_fit_decreasing(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Rows of indices into ``lengths`` whose lengths sum to at most ``width`` each.

    The leaves of the tree are the possible amounts of free space; an inner node
    tells whether any open row below it has that much left.
    """
    leaves = 1 << width.bit_length()
    open_rows: list[list[int]] = [[] for _ in range(width + 1)]
    tree = bytearray(2 * leaves)
    rows: list[list[int]] = []

    def mark(space: int, there: int) -> None:
        node = leaves + space
        tree[node] = there
        while node > 1:
            node >>= 1
            there = tree[2 * node] | tree[2 * node + 1]
            if tree[node] == there:
                break
            tree[node] = there

    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        node = leaves + need
        if not tree[node]:  # climb to the nearest subtree of larger spaces that has an open row
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
        if node:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            space = node - leaves
            row = open_rows[space].pop()
            if not open_rows[space]:
                mark(space, 0)
            rows[row].append(i)
        else:
            space, row = width, len(rows)
            rows.append([i])
        if left := space - need:
            open_rows[left].append(row)
            if len(open_rows[left]) == 1:
                mark(left, 1)
    return rows


def pack_documents(
    docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", *,
    width: int = 2048, end_id: int | None = None, block_tokens: int = 4_000_000,
) -> DataFrame:
    """One output row per row of the packed id matrices.

    ``ids`` holds ``width`` little-endian 32-bit ids, zeros after the first
    ``n_tokens``; stacking the rows of a shard gives its matrix.  ``cu_seqlens``
    has the cumulative segment lengths from 0 to ``n_tokens``, ``position_resets``
    the places where positions start again from 0, ``doc_ids`` and ``doc_offsets``
    the document of each segment and its place among that document's ids.
    ``end_id`` is appended to every document if given.  Null and empty texts have
    no tokens and appear in no row (unless ``end_id`` is given).  Other columns
    are ignored; repeated rows are packed as often as they occur.
    """
    sent = docs.sparkSession.sparkContext.broadcast(spec)
    tail = [] if end_id is None else [end_id]

    def rows_of(shard: int, first: int, pieces: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        packed = best_fit_decreasing(np.array([len(p[2]) for p in pieces], dtype=np.int64), width)
        out = []
        for k, members in enumerate(packed):
            bounds = np.cumsum([0, *(len(pieces[i][2]) for i in members)], dtype=np.int32)
            ids = np.zeros(width, dtype="<u4")
            ids[: bounds[-1]] = np.concatenate([pieces[i][2] for i in members])
            out.append((shard, first + k, int(bounds[-1]), ids.tobytes(), bounds, bounds[:-1], [pieces[i][0] for i in members], [pieces[i][1] for i in members]))
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        names = [c.split()[0] for c in PACKED_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(sent.value)
        shard, done, held, pieces = 0, 0, 0, []
        for batch in batches:
            for doc_id, text, part in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("shard")):
                shard = part.as_py()
                ids = np.array(encoder.ids(text.as_py()) + tail, dtype="<u4")
                for at in range(0, len(ids), width):
                    pieces.append((doc_id, at, ids[at : at + width]))
                held += len(ids)
                if held >= block_tokens:
                    yield (packed := rows_of(shard, done, pieces))
                    done, held, pieces = done + packed.num_rows, 0, []
        if pieces:
            yield rows_of(shard, done, pieces)

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.spark_partition_id().alias("shard"))
    return plain.mapInArrow(run, PACKED_SCHEMA)
