"""Per-group winners and top-k cuts.

``best_per_group`` filters a rank of 1 over a window partitioned by the
group; Spark turns that filter into a ``WindowGroupLimit`` that keeps only
candidate rows before the shuffle, so even a hot group sends little data.
``top_k`` becomes ``TakeOrderedAndProject``: each task keeps its own top n and
the driver merges n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    ties: bool = False,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first row of each group under ``order``.

    With ``ties=True`` every row sharing the first place survives (dense rank);
    otherwise exactly one row per group does (row number), so ``order`` should
    end in a unique key to make the choice deterministic.  NULL group keys form
    a group of their own.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    rank = (F.dense_rank() if ties else F.row_number()).over(w)
    name = rank_col or "_rank"
    out = df.withColumn(name, rank).where(F.col(name) == 1)
    return out if rank_col else out.drop(name)


def first_per_group(df: DataFrame, by: Sequence[str], keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The row with the smallest ``keys`` (ascending, NULLs first) in each group, as an aggregate.

    Computed as ``min`` over a struct of the keys and the payload, which Spark
    aggregates partially before the shuffle: a group holding a third of all
    rows reaches the final aggregate as one row per task, never as one huge
    window partition.  Put a unique column last in ``keys`` for a
    deterministic choice.
    """
    fields = []
    for i, k in enumerate(keys):
        fields += [F.col(k).isNotNull().alias(f"_k{i}_known"), F.col(k).alias(f"_k{i}")]
    fields += [F.col(c).alias(f"_p_{c}") for c in payload]
    best = df.groupBy(*by).agg(F.min(F.struct(*fields)).alias("_best"))
    out = [F.col(f"_best._k{i}").alias(k) for i, k in enumerate(keys)]
    out += [F.col(f"_best._p_{c}").alias(c) for c in payload if c not in keys]
    return best.select(*by, *out)


def top_k(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under ``order``; ties at the cut are broken by ``order`` alone."""
    return df.orderBy(*order).limit(n)


def top_and_bottom(
    df: DataFrame, value: str, n: int, tiebreak: Sequence[Column] = (), bounded: bool = False
) -> DataFrame:
    """The ``n`` highest rows of ``value`` together with the ``n`` lowest (UNION ALL).

    Rows with a NULL ``value`` are ignored.  A frame with fewer than ``2n`` rows
    returns some rows twice; nothing marks which half a row came from.
    By default each half is a top-k over the frame.  With ``bounded=True``
    (frames bounded by a dimension, such as one row per branch) both ranks are
    taken in one window pass, so the frame is computed only once.
    """
    scored = df.where(F.col(value).isNotNull())
    high_order = [F.col(value).desc(), *tiebreak]
    low_order = [F.col(value).asc(), *tiebreak]
    if not bounded:
        return top_k(scored, n, high_order).unionByName(top_k(scored, n, low_order))
    ranked = scored.withColumn("_high", F.row_number().over(Window.orderBy(*high_order))).withColumn(
        "_low", F.row_number().over(Window.orderBy(*low_order))
    )
    copies = F.explode(F.array_compact(F.array(F.when(F.col("_high") <= n, 1), F.when(F.col("_low") <= n, 2))))
    kept = ranked.where((F.col("_high") <= n) | (F.col("_low") <= n))
    return kept.select(*scored.columns, copies.alias("_half")).drop("_half")


def dominant_value(
    df: DataFrame,
    entity: str,
    value: str,
    tiebreak: Sequence[Column] = (),
    count_col: str = "n",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Each entity's most frequent ``value``, with ``tiebreak`` deciding between equals.

    The count per (entity, value) is aggregated first, with a partial
    aggregate before the shuffle, so skewed entities shrink to one row per
    value before the window runs.  ``tiebreak`` may refer to ``extra_aggs``.
    """
    counts = df.groupBy(entity, value).agg(F.count(F.lit(1)).alias(count_col), *extra_aggs)
    return best_per_group(counts, [entity], [F.col(count_col).desc(), *tiebreak])
