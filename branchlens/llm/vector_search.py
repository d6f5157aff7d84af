"""Exact top-k search by inner product, pruned by vector length and direction.

Queries go to all tasks in blocks of bounded size, one block after the other.  A task sorts the vectors it
reads into buckets by length, longest first.  The k-th best score found so far
gives each query a local threshold on the cosine in a bucket.  Above 1 the bucket
is skipped; a high threshold prunes by coordinates (a vector that close to the
query must nearly agree with it on the query's largest coordinate); a low one
prunes only by length.  The products of what is left are computed exactly.  Tasks
return their k best for each query, and the k best of those are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.storage import stored

BUCKET_RATIO = 1.1
COORDINATES_FROM = 0.8
_EXACT = float(1 << 53)
_QUERIES_AT_ONCE = 256


def whole_steps(vector: Column, scale: int = 256) -> Column:
    """Components as whole steps of 1/``scale``, rounded down; null for a null vector or one with a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class _Best:
    """The k best (row, id, score) of each query so far; ties go to smaller ids."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, k: int):
        self.queries, self.own, self.k = queries, own, k
        self.lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        self.found: list[list[tuple[int, int, int]]] = [[] for _ in queries]  # (-score, id, row)
        self.least = np.full(len(queries), -np.inf)

    def _take(self, q: int, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.least[q]) & (rows != self.own[q]))
        if len(fit) > self.k:  # scores tied with the k-th best stay until ids decide
            fit = fit[scores[fit] >= np.partition(scores[fit], -self.k)[-self.k]]
        fit = fit[np.lexsort((ids[fit], -scores[fit]))[: self.k]]
        if len(fit):
            new = zip((-scores[fit]).astype(np.int64).tolist(), ids[fit].tolist(), rows[fit].tolist())
            self.found[q] = sorted([*self.found[q], *new])[: self.k]
            if len(self.found[q]) == self.k:
                self.least[q] = -self.found[q][-1][0]

    def add(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        buckets = np.floor(np.log(np.maximum(lengths, 1.0)) / np.log(BUCKET_RATIO)).astype(int)
        kind = float if len(vectors) and lengths.max() * max(self.lengths.max(), 1.0) < _EXACT else np.int64
        queries = self.queries.astype(kind)
        for bucket in np.unique(buckets)[::-1]:
            here = np.flatnonzero(buckets == bucket)
            v, longest = vectors[here].astype(kind), lengths[here].max()
            with np.errstate(divide="ignore", invalid="ignore"):
                local = np.where(self.least > 0, self.least / (self.lengths * longest), -1.0) * (1 - 1e-9)
            for q in np.flatnonzero((local >= COORDINATES_FROM) & (local <= 1)):
                unit = self.queries[q] / self.lengths[q]
                top = int(np.abs(unit).argmax())
                spread = np.sqrt(max(0.0, (1 - local[q] ** 2) * (1 - unit[top] ** 2))) + 1e-9
                near = v[:, top] / np.maximum(lengths[here], 1e-300)
                # With a cosine of at least t, the coordinate differs from t * unit[top] by at most the spread on the far side.
                low, high = (local[q] * unit[top] - spread, np.inf) if unit[top] > 0 else (-np.inf, local[q] * unit[top] + spread)
                close = np.flatnonzero((near >= low) & (near <= high))
                self._take(q, v[close] @ queries[q], ids[here[close]], rows[here[close]])
            rest = np.flatnonzero(local < COORDINATES_FROM)
            for at in range(0, len(rest), _QUERIES_AT_ONCE):
                part = rest[at : at + _QUERIES_AT_ONCE]
                scores = queries[part] @ v.T
                for i in np.flatnonzero(scores.max(axis=1) >= self.least[part]):
                    self._take(part[i], scores[i], ids[here], rows[here])


def top_matches(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *,
    k: int = 5, scale: int = 256, queries_per_block: int = 8192,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``is_query`` holds, its ``k`` best other rows.

    Components count in whole steps of 1/``scale``.  Equal scores rank by smaller id.
    Vectors that are null or hold a null or non-finite component take no part, nor do
    rows without an id; vectors of different lengths are never compared.  A repeated
    row is a row of its own.  With fewer than ``k`` other rows all are returned.
    Scores must fit into 64 bits.
    """
    steps = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), whole_steps(F.col(vector_col), scale).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where("v is not null and vec_id is not null").withColumn("row", F.monotonically_increasing_id())
    rows = stored(steps.select("row", "vec_id", F.size("v").alias("size"), "v", "asks"), "vectors")
    # Blocks of queries have a bounded size, however many queries there are.
    asked = rows.where("asks").groupBy("size").agg(F.count("*").alias("n")).collect()
    found = None
    for size, n in sorted((r["size"], r.n) for r in asked):
        blocks = -(-n // queries_per_block)
        for block in range(blocks):
            part = rows.where((F.col("asks")) & (F.col("size") == size) & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block))
            hits = _search(rows.where(F.col("size") == size), part.select("row", "vec_id", "v").toPandas(), k)
            found = hits if found is None else found.union(hits)
    schema = "query_id long, rank int, vec_id long, score long"
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, queries, k: int) -> DataFrame:
    """``query_row, query_id, vec_id, row, score`` of the k best in each task, for one block of queries, which is released afterwards."""
    block = (np.stack(queries["v"].to_numpy()), queries["row"].to_numpy(), queries["vec_id"].to_numpy())
    sent = rows.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, own, names = sent.value
        best = _Best(asked, own, k)
        for batch in batches:
            if batch.num_rows:
                v = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, asked.shape[1])
                best.add(v, batch.column("vec_id").to_numpy(), batch.column("row").to_numpy())
        out = [(own[q], names[q], i, row, -minus) for q, hits in enumerate(best.found) for minus, i, row in hits]
        columns = zip(*out) if out else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_row", "query_id", "vec_id", "row", "score"])

    found = stored(rows.select("row", "vec_id", "v").mapInArrow(run, "query_row long, query_id long, vec_id long, row long, score long"), "matches")
    sent.destroy()
    return found
